with wanted as (
    select distinct seq, barcode, quantity, location, shop.x_coord, shop.y_coord
    from requests join businesses using (long_name) join locations shop on shop.label = location
    where op = 'purchase_product' and quantity > 0
),
candidates as (
    select
        seq, id, tag,
        if(located_at = location, 0,
            1 + floor(sqrt((lot.x_coord - wanted.x_coord) ^ 2 + (lot.y_coord - wanted.y_coord) ^ 2))::bigint)
            as leg_fuel,
        price
    from contain
    join vans using (id, tag)
    join locations lot on lot.label = located_at
    join wanted on wanted.barcode = contain.barcode and wanted.quantity <= contain.quantity
)
select seq, id, tag, leg_fuel, price
from wanted left join candidates using (seq)
qualify row_number() over (partition by seq order by leg_fuel, price, id, tag) = 1
