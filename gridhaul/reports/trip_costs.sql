with legs as (
    select
        seq, located_at as departure, drive.label as arrival,
        if(located_at = drive.label, 0,
            1 + floor(sqrt((a.x_coord - b.x_coord) ^ 2 + (a.y_coord - b.y_coord) ^ 2))::bigint) as fuel_out,
        if(drive.label = home_base, 0,
            1 + floor(sqrt((b.x_coord - c.x_coord) ^ 2 + (b.y_coord - c.y_coord) ^ 2))::bigint) as fuel_home
    from (select distinct seq, id, tag, label from requests where op = 'drive_van') drive
    left join vans using (id, tag)
    left join delivery_services using (id)
    left join locations a on a.label = located_at
    left join locations b on b.label = drive.label
    left join locations c on c.label = home_base
)
select *, fuel_out + fuel_home as fuel_needed from legs
