"""DuckDB SQL queries for the expected results of the user jobs."""

from loadwright.plans.feeds.sql import USER_RECORDS, integer_at, text_at

USER = "first_name, last_name, country, username, password, email"

VALID_USERS = f"""
    select * from (
        select response_id, run_id, slot, fetched_at, landed_at,
            {text_at("name.first")} as first_name, {text_at("name.last")} as last_name,
            {text_at("location.country")} as country, {text_at("login.username")} as username,
            {text_at("login.password")} as password, {text_at("email")} as email
        from ({USER_RECORDS}) where position = 0
    ) where columns(*) is not null
"""

LATEST_USERS = f"""
    select * from ({VALID_USERS})
    qualify row_number() over (partition by email order by fetched_at desc, response_id desc) = 1
"""

USER_INGEST = f"""
    select {USER} from ({VALID_USERS}) anti join stored_users using (email)
    qualify row_number() over (partition by email order by fetched_at, response_id) = 1
"""

USER_INGEST_STAGED = f"select {USER} from stored_users union all ({USER_INGEST})"

USER_INGEST_FANOUT = f"""
    with slots as (
        select * from ({VALID_USERS}) where slot between 1 and 5
        qualify row_number() over (
            partition by run_id, slot order by fetched_at desc, response_id desc) = 1
    ),
    complete as (select * from slots qualify count(*) over (partition by run_id) = 5)
    select run_id, slot, {USER} from complete anti join stored_users using (email)
    qualify row_number() over (partition by email order by fetched_at, response_id) = 1
"""

USER_FETCH_TO_TABLE = f"""
    with attempts as (
        select distinct response_id,
            dense_rank() over (partition by run_id, slot order by fetched_at, response_id) as nth
        from user_responses
    ),
    slots as (
        select * from ({VALID_USERS}) join attempts using (response_id) where slot between 1 and 5
        qualify nth = min(nth) over (partition by run_id, slot)
    ),
    complete as (
        select *, least(max(nth) over (partition by run_id), 2) as load_pass from slots
        qualify count(*) over (partition by run_id) = 5
    )
    select {USER}, run_id, slot, load_pass from complete anti join stored_users using (email)
    qualify row_number() over (partition by email order by load_pass, run_id, slot) = 1
    union all
    select {USER}, null, null, null from stored_users
"""

USER_UPSERT = f"""
    with newest as (select {USER} from ({LATEST_USERS}))
    select n.*, case
        when s.email is null then 'inserted'
        when [n.first_name, n.last_name, n.country, n.username, n.password]
            != [s.first_name, s.last_name, s.country, s.username, s.password] then 'updated'
        else 'unchanged' end as action
    from newest n left join stored_users s on s.email = n.email
    union all
    select {USER}, 'unchanged' from stored_users anti join newest using (email)
"""

USER_DAILY_CATCHUP = f"""
    with dated as (
        select *, fetched_at::date as day from ({VALID_USERS}) where fetched_at >= '2020-01-01'
    ),
    first_run as (select * from dated where day < '2020-02-01' and landed_at < '2020-02-01')
    select response_id, day, {USER} from first_run
    union all
    select response_id, day, {USER} from dated anti join first_run using (day)
    where day < (select max(fetched_at)::date from user_responses)
"""

USER_CHANGE_HISTORY = f"""
    with openings as (
        select * from ({VALID_USERS})
        qualify [{USER}] is distinct from
            lag([{USER}]) over (partition by email order by fetched_at, response_id)
    )
    select email, row_number() over timeline as version,
        first_name, last_name, country, username, password,
        fetched_at as valid_from, lead(fetched_at) over timeline as valid_to
    from openings
    window timeline as (partition by email order by fetched_at, response_id)
"""


def _text_or_digits(path: str) -> str:
    return (
        f"case when json_type(record, '$.{path}') in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"then record ->> '$.{path}' end"
    )


USER_RECORDS_EXPLODE = f"""
    select response_id, position,
        {_text_or_digits("name.first")} as first_name, {_text_or_digits("name.last")} as last_name,
        {_text_or_digits("location.city")} as city,
        {_text_or_digits("location.country")} as country,
        {_text_or_digits("location.postcode")} as postcode,
        {_text_or_digits("login.username")} as username, {_text_or_digits("email")} as email,
        try_cast({integer_at("age")} as int) as age,
        case when json_type(record, '$.consent.news') = 'BOOLEAN'
            then (record ->> '$.consent.news') = 'true' end as news,
        case when json_type(record, '$.consent.channels') = 'ARRAY' then [
            case when json_type(channel) in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                then channel ->> '$' end
            for channel in json_extract(record, '$.consent.channels[*]')
        ] end as channels
    from ({USER_RECORDS})
"""

USER_BATCHES_UNION = f"""
    select response_id, slot, {USER} from ({VALID_USERS})
    union all
    select null, null, {USER} from stored_users
"""

PRIMARY_KEY_VIOLATIONS = f"""
    select * from (
        select email, count(*) as incoming, count(distinct [{USER}]) as variants,
            email in (select email from stored_users) as already_stored,
            min(response_id) as lowest_response_id
        from ({VALID_USERS}) group by email
    ) where incoming > 1 or already_stored
"""

INGEST_RECONCILIATION = f"""
    with fates as (
        select response_id, case
            when email in (select email from stored_users) then 'already_stored'
            when row_number() over (partition by email order by fetched_at, response_id) = 1
                then 'added'
            else 'repeated' end as fate
        from ({VALID_USERS})
    )
    select fetched_at::date as day, count(*) as landed,
        count(*) - count(distinct response_id) as redelivered,
        count(distinct response_id) filter (fate is null) as rejected,
        count(distinct response_id) filter (fate = 'already_stored') as already_stored,
        count(distinct response_id) filter (fate = 'repeated') as repeated,
        count(distinct response_id) filter (fate = 'added') as added
    from user_responses left join fates using (response_id)
    group by all
"""
