with managers as (select manager as username, 'yes' as status from delivery_services)
select
    username, tax_id, salary, hired, experience,
    ifnull(license_id, 'n/a') as license_id,
    ifnull(successful_trips::varchar, 'n/a') as successful_trips,
    ifnull(status, 'no') as manager_status
from employees
left join drivers using (username)
left join managers using (username)
