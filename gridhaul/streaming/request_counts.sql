select
    date_trunc('hour', issued_at) as hour_start, op,
    count(*) as requests,
    count(*) filter (where received_at - issued_at > interval 15 minutes) as late_requests,
    max(received_at) as last_received
from (select distinct seq, op, issued_at, received_at from requests)
group by all
