select
    iname as product_name, located_at as location,
    sum(quantity)::bigint as amount_available, min(price) as low_price, max(price) as high_price
from vans join contain using (id, tag) join products using (barcode)
group by all
order by product_name nulls first, location
