with occupants as (
    select locations.*, ifnull(businesses.long_name, delivery_services.long_name) as occupant
    from locations
    left join businesses on location = label
    left join delivery_services on home_base = label
)
select
    label, occupant as long_name, x_coord, y_coord, space,
    count(*) as num_vans,
    string_agg(id || tag, ',' order by tag, id) as van_ids,
    space - count(*) as remaining_capacity
from occupants join vans on located_at = label
group by label, occupant, x_coord, y_coord, space
