select 'owner_is_employee' as rule, username as row_key
from users semi join employees using (username) where is_owner
union all
select 'driver_is_worker', username from drivers semi join workers using (username)
union all
select 'tax_id_shared', username from employees qualify count(tax_id) over (partition by tax_id) > 1
union all
select 'license_shared', username from drivers qualify count(license_id) over (partition by license_id) > 1
union all
select 'double_manager', manager from delivery_services group by manager having count(manager) > 1
union all
select 'driver_two_services', driven_by from vans
where driven_by is not null group by driven_by having min(id) <> max(id)
union all
select 'coords_shared', label from locations qualify count(*) over (partition by x_coord, y_coord) > 1
union all
select 'overfull_location', label from locations
where space < (select count(*) from vans where located_at = label)
union all
select 'bad_rating', long_name from businesses where rating not in (1, 2, 3, 4, 5)
union all
select 'over_capacity', id || '|' || tag from vans
where capacity < (select ifnull(sum(quantity), 0) from contain where id = vans.id and tag = vans.tag)
union all
select 'bad_quantity', id || '|' || tag || '|' || barcode from contain where quantity < 1
