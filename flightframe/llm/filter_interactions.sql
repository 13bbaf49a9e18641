with texts as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as t,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), failed as (
    select part, [
        len(words) < 50,
        100 * len(list_distinct(words)) < 65 * len(words),
        100 * len(regexp_extract_all(t, '[A-Z]')) > 5 * length(t),
        regexp_matches(t, '[#$%&*|]'),
        coalesce(doc_id > min(doc_id) over (partition by t), false)] as fails,
        exists (from labels l where l.doc_id = texts.doc_id and quality = 1) as good,
        exists (from labels l where l.doc_id = texts.doc_id and toxic = 1) as toxic
    from texts
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as x
), orders as (
    select a.x || b.x || c.x || d.x || e.x as filter_order
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps as (
    select filter_order, unnest(range(1, 6)) as step from orders
), judged as (
    select part, filter_order, step, good, toxic, fails[ascii(filter_order[step]) - 64] as here,
        list_bool_or([false] || [fails[ascii(filter_order[i]) - 64] for i in range(1, step)]) as before,
        len(list_filter(fails, lambda f: f)) = 1 as one
    from failed, steps
), sums as (
    select part, filter_order, step, count(*) filter (not here and not before) as kept,
        count(*) filter (here and not before) as removed, count(*) filter (here and before) as redundant,
        count(*) filter (here and one) as unique_fails, count(*) filter (here and not before and good) as good_lost,
        count(*) filter (here and not before and toxic) as toxic_lost
    from judged group by all
)
select *, sum(removed) over (partition by part, filter_order[step])::bigint as shapley from sums
