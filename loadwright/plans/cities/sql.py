"""DuckDB reference queries for the expected output of the city jobs."""

from loadwright.plans.feeds.sql import CITY_ENVELOPES, CITY_RECORDS, integer_at, text_at

CITY_SELECT_LIST = 'city, country, "count", parameters'

_TYPED_RECORDS = f"""
    select *, case
        when city is null then 'null_city'
        when country is null then 'null_country'
        when "count" is null then 'null_count'
        when try_cast("count" as int) is null then 'count_overflow' end as problem
    from (
        select response_id, position, run_date, {text_at("city")} as city,
            {text_at("country")} as country, {integer_at("count")} as "count",
            case when json_type(record, '$.parameters') = 'ARRAY'
                and list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.parameters[*]'))
                then json_extract_string(record, '$.parameters[*]') end as parameters,
            (record ->> '$.parameters') is not null as has_parameters
        from ({CITY_RECORDS})
    )
"""

# WITH clause defining `records` and `good` (the valid responses). The join key is `response_id`.
VALID_RESPONSES_CTE = f"""
    with typed as ({_TYPED_RECORDS}),
    records as (select response_id, position, {CITY_SELECT_LIST} from typed),
    good as (
        select response_id, run_date, country as requested, page, fetched_at
        from ({CITY_ENVELOPES})
        where results is not null and response_id not in (
            select response_id from typed
            where problem is not null or (has_parameters and parameters is null))
    )
"""

LATEST_CITY_RECORDS = f"""
    {VALID_RESPONSES_CTE}
    select country, city, "count", parameters, fetched_at from good join records using (response_id)
    qualify row_number() over (
        partition by country, city order by fetched_at desc, response_id desc, position desc) = 1
"""

CITY_RECORDS_EXPLODE = f"select * exclude (has_parameters) from ({_TYPED_RECORDS})"

CITY_STAGING_EXPORT = f"{VALID_RESPONSES_CTE} select {CITY_SELECT_LIST} from good join records using (response_id)"

CITY_TABLE_REFRESH = f"""
    {VALID_RESPONSES_CTE},
    pages as (
        select * from good
        where requested = 'PT'
            and run_date = (select max(run_date) from good where requested = 'PT')
        qualify row_number() over (partition by page order by fetched_at desc, response_id desc) = 1
    )
    select row_number() over (order by page, position) as id, {CITY_SELECT_LIST}
    from pages join records using (response_id)
"""

CITY_REFRESH_ALL_COUNTRIES = f"""
    {VALID_RESPONSES_CTE},
    pages as (
        select * from good
        qualify row_number() over (partition by requested, page
            order by run_date desc, fetched_at desc, response_id desc) = 1
    )
    select row_number() over (order by requested, page, position) as id, {CITY_SELECT_LIST}, run_date
    from pages join records using (response_id)
"""

CITY_FETCH_TO_TABLE = f"""
    {VALID_RESPONSES_CTE},
    attempts as (
        select distinct response_id, dense_rank() over (
            partition by run_date, country, page order by fetched_at, response_id) as attempts
        from city_responses
    ),
    pages as (
        select * from good join attempts using (response_id)
        qualify rank() over (partition by requested, page order by run_date desc, attempts) = 1
    )
    select row_number() over (order by requested, page, position) as id, {CITY_SELECT_LIST}, run_date, attempts
    from pages join records using (response_id)
"""

CITY_REFRESH_DIFF = f"""
    {VALID_RESPONSES_CTE},
    pages as (
        select * from good
        qualify row_number() over (partition by run_date, requested, page
            order by fetched_at desc, response_id desc) = 1
    ),
    snapshots as (
        select run_date as day, {CITY_SELECT_LIST} from pages join records using (response_id)
        qualify row_number() over (
            partition by run_date, country, city order by response_id desc, position desc) = 1
    ),
    steps as (
        select run_date, lag(run_date) over (order by run_date) as previous
        from (select distinct run_date from city_responses) qualify previous is not null
    ),
    earlier as (select * from steps join snapshots on day = previous),
    later as (select * from steps join snapshots on day = run_date)
    select run_date, country, city,
        case when earlier.day is null then 'added' when later.day is null then 'removed'
            else 'changed' end as change,
        earlier."count" as old_count, later."count" as new_count
    from earlier full join later using (run_date, country, city)
    where earlier."count" is distinct from later."count"
        or earlier.parameters is distinct from later.parameters
"""

POLLUTANT_COVERAGE = f"""
    with cities as (select *, count(*) over (partition by country) as total from ({LATEST_CITY_RECORDS}))
    select country, parameter, count(*) as cities, sum("count")::bigint as measurements,
        count(*) / any_value(total) as share
    from (select *, unnest(list_distinct(parameters)) as parameter from cities)
    group by country, parameter
"""

COUNTRY_OVERVIEW = f"""
    with cities as ({LATEST_CITY_RECORDS})
    select iso, name,
        (select count(*) from patient p where p.address.country = c.iso) as patients,
        (select count(*) from patient p join patient_disease on patient_id = p.id
            where p.address.country = c.iso) as diagnoses,
        (select count(*) from stored_users u where u.country = c.name) as users,
        (select count(*) from cities where cities.country = c.iso) as cities
    from countries c
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'

STAGING_FILE_SCAN = f"""
    with split as (
        select *, [
            case when starts_with(token, '"') then replace(token[2:-2], '""', '"')
                else nullif(token, '') end
            for token in regexp_extract_all(line || ';', '{_CSV_FIELD_PATTERN};', 1)
        ] as fields
        from city_staging
    ),
    judged as (
        select *, case
            when not regexp_full_match(line, '{_CSV_FIELD_PATTERN}(;{_CSV_FIELD_PATTERN})*') then 'bad_quoting'
            when len(fields) != 4 then 'field_count'
            when fields[3] is not null and not (regexp_full_match(fields[3], '[+-]?[0-9]+')
                and try_cast(fields[3] as int) is not null) then 'bad_count'
            else 'ok' end as outcome
        from split
    )
    select file_id, line_no, outcome, kept[1] as city, kept[2] as country,
        kept[3]::int as "count", kept[4] as parameters
    from (select *, case when outcome = 'ok' then fields end as kept from judged)
"""

_ARRAY_ELEMENT_PATTERN = (
    r"""("(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^ ,{}"''](?:[^,{}"]*[^ ,{}"])?)"""
)

PARSEABLE_CITY_LINES = rf"""
    select file_id, line_no, city, country, "count", [
        case when token[1] in ('"', '''') then regexp_replace(token[2:-2], '\\(.)', '\1', 'gs')
            else nullif(token, 'NULL') end
        for token in regexp_extract_all(parameters, '(?s){_ARRAY_ELEMENT_PATTERN}')
    ] as parameters
    from ({STAGING_FILE_SCAN})
    where city is not null and country is not null and "count" is not null and coalesce(
        regexp_full_match(parameters, '(?s)\{{ *({_ARRAY_ELEMENT_PATTERN} *(, *{_ARRAY_ELEMENT_PATTERN} *)*)?\}}'), true)
"""

CITY_BULK_LOAD = f"""
    with readable as ({PARSEABLE_CITY_LINES})
    select row_number() over (order by file_id, line_no) as id, {CITY_SELECT_LIST} from readable
    where file_id not in (
        select file_id from city_staging anti join readable using (file_id, line_no))
"""
