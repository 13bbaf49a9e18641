with texts as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as t
    from documents
), numbered as (
    select doc_id, t, row_number() over (partition by t order by doc_id desc nulls last) as place from texts
)
select doc_id, first_value(doc_id) over same as keep_id, count(*) over (partition by t) as group_size,
    place = 1 as kept, sha256(t) as text_sha256
from numbered window same as (partition by t order by place)
