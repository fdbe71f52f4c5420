with recursive near as (
    select a.label, b.label as other
    from locations a join locations b on (a.x_coord - b.x_coord) ^ 2 + (a.y_coord - b.y_coord) ^ 2 < 100
),
linked (label, other) as (
    select label, other from near
    union
    select linked.label, near.other from linked join near on near.label = linked.other
)
select
    label, min(other) as zone_id, count(*) as zone_size,
    (select count(*) - 1 from near where near.label = linked.label) as num_neighbours
from linked
group by label
