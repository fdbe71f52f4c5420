with fleet as (select located_at, home_base from vans left join delivery_services using (id)),
counts as (
    select
        label, space,
        (select count(*) from fleet where located_at = label) as num_vans,
        (select count(*) from fleet where located_at = label and home_base = label) as home_vans,
        (select count(*) from fleet where located_at <> label and home_base = label) as due_back,
        (select count(*) from businesses where location = label) as num_businesses,
        (select count(*) from delivery_services where home_base = label) as num_services
    from locations
)
select *, space - num_vans as remaining_capacity from counts
