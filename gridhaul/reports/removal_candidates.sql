select 'product' as kind, barcode as name, null::bigint as tag, 0::bigint as vans_first
from products anti join contain using (barcode)
union all
select 'van', id, tag, 0 from vans anti join contain using (id, tag)
union all
select 'driver', username, null, (select count(*) from vans where driven_by = username)
from drivers
where not exists (select 1 from vans join contain using (id, tag) where driven_by = username)
