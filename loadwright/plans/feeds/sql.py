"""DuckDB SQL queries for the expected output of the feed jobs."""

_ENVELOPES = """
    select *, case when outcome in ('ok', 'empty') then json_extract(document, '$.results[*]') end
        as results
    from (
        select *, case
            when status is null or status not between 200 and 299 then 'http_error'
            when coalesce(body, '') = '' then 'no_body'
            when document is null then 'malformed'
            when json_type(document, '$.results') is null then 'no_results'
            when json_type(document, '$.results') != 'ARRAY' then 'not_a_list'
            when json_array_length(document, '$.results') = 0 then 'empty'
            else 'ok' end as outcome
        from (select distinct *, case when json_valid(body) then body end as document from {table})
    )
"""

USER_ENVELOPES = _ENVELOPES.format(table="user_responses")
CITY_ENVELOPES = _ENVELOPES.format(table="city_responses")

_RECORDS = """
    select * exclude (body, document, results), unnest(results) as record,
        generate_subscripts(results, 1) - 1 as position
    from ({envelopes})
"""

USER_RECORDS = _RECORDS.format(envelopes=USER_ENVELOPES)
CITY_RECORDS = _RECORDS.format(envelopes=CITY_ENVELOPES)


def text_at(path: str) -> str:
    """Return a SQL expression that extracts the string at `path` from `record`."""
    return f"case when json_type(record, '$.{path}') = 'VARCHAR' then record ->> '$.{path}' end"


def integer_at(path: str) -> str:
    """Return a SQL expression that extracts the 64-bit integer at `path` from `record`."""
    return (
        f"case when json_type(record, '$.{path}') in ('BIGINT', 'UBIGINT') "
        f"then try_cast(record ->> '$.{path}' as bigint) end"
    )


ENVELOPE_VALIDATION = f"""
    select 'users' as feed, response_id, outcome, len(results) as records from ({USER_ENVELOPES})
    union all
    select 'cities', response_id, outcome, len(results) from ({CITY_ENVELOPES})
"""

NOT_NULL_VIOLATIONS = f"""
    with candidates as (
        select 'users' as target, record from ({USER_RECORDS}) where position = 0
        union all
        select 'cities', record from ({CITY_RECORDS})
    ),
    required(target, column_name, path) as (values
        ('users', 'first_name', '$.name.first'), ('users', 'last_name', '$.name.last'),
        ('users', 'country', '$.location.country'), ('users', 'username', '$.login.username'),
        ('users', 'password', '$.login.password'), ('users', 'email', '$.email'),
        ('cities', 'city', '$.city'), ('cities', 'country', '$.country'),
        ('cities', 'count', '$.count')
    )
    select r.target, column_name, count(c.target) as checked,
        count(c.target) filter (json_extract_string(record, path) is null) as violations
    from required r left join candidates c on c.target = r.target
    group by all
"""

PAYLOAD_SCHEMA_PROFILE = f"""
    with recursive records as (
        select 'users' as feed, fetched_at, record from ({USER_RECORDS})
        union all
        select 'cities', fetched_at, record from ({CITY_RECORDS})
    ),
    nodes as (
        select feed, fetched_at::date as day, null::varchar as path, record as node from records
        union all
        select feed, day, concat_ws('.', path, member.key), member.value
        from (
            select *, unnest(map_entries(node::map(varchar, json))) as member
            from nodes where json_type(node) = 'OBJECT'
        )
    )
    select feed, path,
        case coalesce(json_type(node), 'NULL') when 'VARCHAR' then 'string'
            when 'BOOLEAN' then 'boolean' when 'ARRAY' then 'array' when 'NULL' then 'null'
            else 'number' end as json_type,
        count(*) as occurrences, min(day) as first_day, max(day) as last_day
    from nodes
    where path is not null and json_type(node) is distinct from 'OBJECT'
    group by all
"""

HTTP_CITY_FETCH = """
    select run_date, country, page, status, body,
        coalesce(status between 200 and 299, false) as succeeded
    from city_responses
    qualify row_number() over (
        partition by run_date, country, page order by fetched_at desc, response_id desc) = 1
"""

_USER_ATTEMPTS = """
    select run_id, slot,
        row_number() over (partition by run_id, slot order by fetched_at, response_id) as attempts,
        status, body, coalesce(status between 200 and 299, false) as succeeded
    from (select distinct * from user_responses)
"""

HTTP_USER_FANOUT = f"""
    select * from ({_USER_ATTEMPTS})
    qualify attempts = coalesce(
        min(attempts) filter (succeeded) over (partition by run_id, slot),
        max(attempts) over (partition by run_id, slot))
"""

LANDED_BY_STATUS = f"""
    select 'users' as feed, 'replayed' as source, status, succeeded, count(*) as requests
    from ({HTTP_USER_FANOUT}) group by all
    union all
    select 'cities', 'replayed', status, succeeded, count(*) from ({HTTP_CITY_FETCH}) group by all
"""

FETCH_USERS_ONCE = f"select * from ({_USER_ATTEMPTS}) where attempts = 1"

FETCH_FIRST_PAGES = """
    with newest as (
        select * from city_responses where page = 1
        qualify row_number() over (
            partition by country order by fetched_at desc, response_id desc) = 1
    )
    select country, (response_id is not null)::int as attempts, status, body,
        coalesce(status between 200 and 299, false) as succeeded
    from (select distinct country from city_responses) left join newest using (country)
"""

HTTP_CONNECTION_FETCH = """
    with calls as (
        select *, coalesce(host != '', false) as sent, try_cast(extra as json) as settings
        from service_connections where conn_type = 'http'
    )
    select conn_id, sent,
        case when sent then concat('http://', host, ':' || nullif(port, 0), '/api/') end as url,
        case when sent and login != ''
            then sha256('Basic ' || base64(encode(concat(login, ':', password))))
            end as auth_digest,
        case when sent and json_type(settings, '$.token') = 'VARCHAR'
            then sha256(nullif(settings ->> '$.token', '')) end as key_digest
    from calls
"""
