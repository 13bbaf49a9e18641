with docs as (
    select row_number() over () as row, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), words as (
    select row, lang, source, unnest(terms) as term from docs
), kept as (
    select lang, term, count(*) as n from words group by lang, term having count(distinct row) >= 3
), langs as (
    select lang, count(*) as v, sum(n) as total from kept group by lang
), sources as (
    select distinct lang, source from docs
), cells as (
    select s.lang, s.source, k.term, k.n as lang_n, count(w.row) as n
    from sources s join kept k on k.lang = s.lang
    left join words w on w.lang = s.lang and w.source = s.source and w.term = k.term
    group by all
), shares as (
    select c.lang, source, term, c.n,
        (1 + 1000000000::hugeint * (c.n + 1) // (sum(c.n) over (partition by c.lang, source) + v))::hugeint as p,
        (1 + 1000000000::hugeint * (lang_n + 1) // (total + v))::hugeint as lang_p
    from cells c join langs l on l.lang = c.lang
), pairs as (
    select s.lang, s.source, 'pair' as part, o.source as item, coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) as value
    from sources s join sources o on o.lang = s.lang and o.source <> s.source
    left join shares a on a.lang = s.lang and a.source = s.source
    left join shares b on b.lang = o.lang and b.source = o.source and b.term = a.term
    where a.term is null or b.term is not null
    group by all
), terms as (
    select lang, source, 'term' as part, term as item, (p - lang_p) * (p - lang_p) // lang_p as value
    from shares where n > 0 and p > lang_p
)
select lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, item) as rank
from (select * from pairs union all select * from terms)
qualify part = 'pair' or rank <= 200
