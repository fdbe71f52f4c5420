with purchases as (
    select distinct seq, issued_at, location, quantity
    from requests join businesses using (long_name)
    where op = 'purchase_product' and quantity > 0
)
select
    time_bucket(interval 6 hours, issued_at) - to_hours(hours_back) as window_start, location,
    count(*) as requests, sum(quantity)::bigint as packages
from purchases, (values (0), (6), (12), (18)) as windows (hours_back)
group by all
