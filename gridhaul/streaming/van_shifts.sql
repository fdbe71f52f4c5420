with calls as (
    select distinct seq, op, issued_at, id, tag
    from requests
    where op in ('load_van', 'refuel_van', 'drive_van', 'purchase_product') and id is not null and tag is not null
),
gaps as (
    select *, issued_at - lag(issued_at) over (partition by id, tag order by issued_at, seq) as gap from calls
),
numbered as (
    select *, count(*) filter (where gap > interval 60 minutes) over (partition by id, tag order by issued_at, seq)
        as shift
    from gaps
)
select
    id, tag, min(issued_at) as shift_start, max(issued_at) as shift_end,
    count(*) as requests,
    count(*) filter (where op = 'drive_van') as drives,
    count(*) filter (where op = 'purchase_product') as purchases
from numbered
group by id, tag, shift
