select
    label,
    row_number() over (partition by label order by tag, id) as position,
    id, tag,
    ifnull(position > space, false) as over_space
from locations join vans on located_at = label
