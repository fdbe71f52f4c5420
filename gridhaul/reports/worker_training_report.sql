with lessons as (select username, unnest(list_distinct(trainers)) as trainer from workers)
select
    workers.username, first_name, last_name, trainer,
    (select count(*) from lessons given where given.trainer = workers.username) as num_trainees,
    ifnull(len(list_distinct(certifications)), 0) as num_certifications
from workers join users using (username) left join lessons using (username)
