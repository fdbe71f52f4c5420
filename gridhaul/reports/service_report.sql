with cargo as (
    select id, barcode, price * quantity as cost, weight * quantity as weight
    from contain semi join vans using (id, tag) left join products using (barcode)
)
select
    service.*,
    (select ifnull(sum(sales), 0)::bigint from vans where id = service.id) as revenue,
    (select count(distinct barcode) from cargo where id = service.id) as products_carried,
    (select ifnull(sum(cost), 0)::bigint from cargo where id = service.id) as cost_carried,
    (select ifnull(sum(weight), 0)::bigint from cargo where id = service.id) as weight_carried
from delivery_services service
