with named (table_name, column_name, row_key, bad_value, target) as (
    select 'employees', 'username', username, username, 'user' from employees
    union all select 'drivers', 'username', username, username, 'employee' from drivers
    union all select 'workers', 'username', username, username, 'employee' from workers
    union all select 'workers', 'work_for', username, unnest(list_distinct(work_for)), 'service' from workers
    union all select 'workers', 'trainers', username, unnest(list_distinct(trainers)), 'worker' from workers
    union all select 'businesses', 'location', long_name, location, 'location' from businesses
    union all select 'delivery_services', 'home_base', id, home_base, 'location' from delivery_services
    union all select 'delivery_services', 'manager', id, manager, 'worker' from delivery_services
    union all select 'vans', 'id', id || '|' || tag, id, 'service' from vans
    union all select 'vans', 'driven_by', id || '|' || tag, driven_by, 'driver' from vans
    union all select 'vans', 'located_at', id || '|' || tag, located_at, 'location' from vans
    union all select 'contain', 'barcode', id || '|' || tag || '|' || barcode, barcode, 'product' from contain
    union all select 'fund', 'username', username || '|' || business, username, 'owner' from fund
    union all select 'fund', 'business', username || '|' || business, business, 'business' from fund
),
known (target, bad_value) as (
    select 'user', username from users
    union all select 'owner', username from users where is_owner
    union all select 'employee', username from employees
    union all select 'driver', username from drivers
    union all select 'worker', username from workers
    union all select 'service', id from delivery_services
    union all select 'location', label from locations
    union all select 'product', barcode from products
    union all select 'business', long_name from businesses
)
select table_name, column_name, row_key, bad_value
from named anti join known using (target, bad_value)
where bad_value is not null
union all
select 'contain', 'tag', id || '|' || tag || '|' || barcode, tag::varchar
from contain anti join vans using (id, tag)
