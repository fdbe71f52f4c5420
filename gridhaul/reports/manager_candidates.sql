with staff as (
    select username, list_distinct(work_for) as employers, list_distinct(certifications) as held from workers
)
select
    service.id, username, experience,
    ifnull(len(held), 0) as num_certifications,
    exists (select 1 from delivery_services other where other.manager = username and other.id <> service.id)
        as manages_other,
    row_number() over (partition by service.id order by experience desc nulls last, username) as candidate_rank
from staff
join delivery_services service on service.id = employers[1]
left join employees using (username)
where len(employers) = 1 and manager is distinct from username
