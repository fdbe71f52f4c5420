with away as (
    select
        id, tag, located_at, fuel,
        1 + floor(sqrt((here.x_coord - home.x_coord) ^ 2 + (here.y_coord - home.y_coord) ^ 2))::bigint as fuel_home
    from vans
    left join delivery_services using (id)
    left join locations here on here.label = located_at
    left join locations home on home.label = home_base
    where located_at is distinct from home_base
)
select
    *, fuel_home - fuel as shortfall,
    (select ifnull(sum(quantity * price), 0)::bigint from contain where id = away.id and tag = away.tag)
        as payload_value
from away
where fuel_home is null or fuel < fuel_home
