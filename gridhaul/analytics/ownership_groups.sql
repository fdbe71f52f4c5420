with recursive stakes as (
    select username, business, invested, spent
    from fund join users using (username) join businesses on long_name = business
    where is_owner
),
partners as (
    select distinct a.username, b.username as partner from stakes a join stakes b using (business)
),
tied (username, other) as (
    select username, partner from partners
    union
    select tied.username, partner from tied join partners on partners.username = tied.other
),
grouped as (
    select *, row_number() over (partition by business) = 1 as first_stake
    from stakes join (select username, min(other) as group_id from tied group by username) using (username)
)
select
    group_id,
    count(distinct username) as num_owners,
    count(distinct business) as num_businesses,
    ifnull(sum(invested), 0)::bigint as invested,
    sum(if(first_stake, spent, 0))::bigint as debt
from grouped
group by group_id
