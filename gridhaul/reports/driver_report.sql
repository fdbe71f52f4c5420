select
    username, license_id, successful_trips,
    (select count(*) from vans where driven_by = username) as num_vans
from drivers
