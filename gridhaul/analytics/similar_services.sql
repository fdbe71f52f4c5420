with ranges as (
    select id, barcode, count(*) over (partition by id) as size
    from (select distinct id, barcode from contain join vans using (id, tag) join delivery_services using (id))
)
select a.id as id_a, b.id as id_b, count(*) as shared, count(*) / (a.size + b.size - count(*)) as similarity
from ranges a join ranges b on a.barcode = b.barcode and a.id < b.id
group by a.id, b.id, a.size, b.size
having similarity >= 0.5
