with open_lots as (
    select *, (select count(*) from businesses where location = label) as shops
    from locations
    where space is null or space > (select count(*) from vans where located_at = label)
),
legs as (
    select
        id, tag, fuel, shops,
        1 + floor(sqrt((lot.x_coord - here.x_coord) ^ 2 + (lot.y_coord - here.y_coord) ^ 2))::bigint as leg_out,
        if(lot.label = home_base, 0,
            1 + floor(sqrt((lot.x_coord - home.x_coord) ^ 2 + (lot.y_coord - home.y_coord) ^ 2))::bigint) as leg_home
    from vans
    join delivery_services using (id)
    join locations here on here.label = located_at
    join locations home on home.label = home_base
    join open_lots lot on lot.label <> located_at
)
select
    id, tag,
    count(leg_out) as num_destinations,
    ifnull(sum(shops), 0)::bigint as num_businesses,
    max(leg_out) as longest_leg
from vans left join (select * from legs where leg_out + leg_home <= fuel) using (id, tag)
group by id, tag
