select distinct
    drive.seq as drive_seq, purchase.seq as purchase_seq, drive.id, drive.tag, drive.label, purchase.long_name,
    (epoch_us(purchase.issued_at) - epoch_us(drive.issued_at)) // 1000000 as wait_seconds
from requests drive
join requests purchase on purchase.id = drive.id and purchase.tag = drive.tag
join businesses on businesses.long_name = purchase.long_name and businesses.location = drive.label
where drive.op = 'drive_van'
    and purchase.op = 'purchase_product'
    and purchase.issued_at between drive.issued_at and drive.issued_at + interval 30 minutes
