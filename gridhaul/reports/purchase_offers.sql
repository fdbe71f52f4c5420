select
    long_name, barcode,
    count(*) over offers as num_vans,
    (sum(quantity) over offers)::bigint as available,
    id, tag, price, quantity
from contain join vans using (id, tag) join businesses on location = located_at
where quantity > 0
window offers as (partition by long_name, barcode)
qualify row_number() over (partition by long_name, barcode order by price, id, tag) = 1
