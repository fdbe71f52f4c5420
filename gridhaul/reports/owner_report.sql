with stakes as (
    select fund.username, businesses.*
    from fund left join businesses on businesses.long_name = fund.business
)
select
    username, first_name, last_name, address,
    held.num_businesses, held.num_locations, held.highs, held.lows, held.debt
from users, lateral (
    select
        count(*) as num_businesses,
        count(distinct location) as num_locations,
        ifnull(max(rating), 0) as highs,
        ifnull(min(rating), 0) as lows,
        ifnull(sum(spent), 0)::bigint as debt
    from stakes
    where stakes.username = users.username
) held
where is_owner
