"""DuckDB reference queries for the output columns that can be expressed in SQL."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_RULE_MATCHES = f"""
with parts as (
    select page_id,
        {_LOWERCASE_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
), rules(domain, prefix) as (
    values ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
select page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) as rule
from parts left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
group by all
"""

ADD_ONE_UNIGRAM_SCORES = f"""
with tokens as (
    select doc_id, crc32(doc_id::varchar) % 7 = 2 as held_out,
        unnest(list_append({_WORDS_TEMPLATE.format(_LOWERCASE_TEMPLATE.format("text"))}, ' ')) as token
    from documents
), counts as (
    select token, count(*) as c from tokens where not held_out group by token
), totals as (
    select coalesce(sum(c), 0)::bigint as n, count(*) as v from counts
)
select doc_id, held_out, count(*) as n_tokens, count(c) as n_known, n as train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) as base_score
from tokens left join counts using (token), totals
group by doc_id, held_out, n
"""

WORDS_OUTSIDE_REPEATS = f"""
with texts as (
    select doc_id, {_WORDS_TEMPLATE.format("text")} as words from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select *, string_agg(word, ' ') over ahead as passage, count(*) over ahead = 35 as is_whole
    from placed
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), starts as (
    select *, is_whole and count(*) over (partition by passage) > 1 as recurs from windows
), judged as (
    select *, bool_or(recurs) over (partition by doc_id order by place rows 34 preceding) as gone
    from starts
), spans as (
    select doc_id, {{'start': min(place) - 1, 'end': max(place)}} as span
    from (
        select *, place - row_number() over (partition by doc_id order by place) as stretch
        from judged where gone
    )
    group by doc_id, stretch
)
select doc_id, count(word) as n_words, count(*) filter (gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256,
    array(select span from spans where spans.doc_id = texts.doc_id order by span) as repeats
from texts left join judged using (doc_id)
group by doc_id
"""

SOURCE_SIZES = f"""
select doc_id, len({_WORDS_TEMPLATE.format("text")}) as size,
    (sum(size) over (partition by source))::bigint as source_size
from documents
"""

SHINGLE_COMPONENTS = f"""
with recursive texts as (
    select doc_id, {_WORDS_TEMPLATE.format(_LOWERCASE_TEMPLATE.format("text"))} as words from documents
), sets as (
    select doc_id, list_distinct([
        array_to_string(words[start:start + 2], ' ')
        for start in range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) as shingles
    from texts
), members as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as (
    select a.doc_id as one, b.doc_id as other
    from members a join members b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by one, other, a.size, b.size
    having 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached) as (
    select doc_id, doc_id from sets
    union
    select doc_id, other from reach join links on reached = one
)
select doc_id, len(shingles) as n_shingles, component_id,
    (select count(*) from links where one = doc_id) as n_links, doc_id = component_id as kept
from sets join (select doc_id, min(reached) as component_id from reach group by all) using (doc_id)
"""
