"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from loadwright.plans.cities.sql import LATEST_CITY_RECORDS
from loadwright.plans.clinical.sql import LINKS
from loadwright.plans.training.sql import PASSES_THRESHOLD
from loadwright.plans.users.sql import USER, VALID_USERS

DISEASE_REPORT = f"""
    select known_disease as disease_id, disease_name as name, count(*) as diagnoses,
        max(recorded_at) as last_recorded_at
    from ({LINKS}) group by known_disease, disease_name
"""

DAILY_BY_SEX = f"""
    select diagnosed_at::date as day, count(*) filter (sex = 'F') as females,
        count(*) filter (sex = 'M') as males,
        count(*) filter (coalesce(sex, '') not in ('F', 'M')) as others,
        count(*) filter (recorded_at::date > diagnosed_at::date) as late_rows
    from ({LINKS})
    where disease_name = 'Cataract' and diagnosed_at is not null
    group by all
"""

PATIENT_DOCUMENTS = """
    select id::varchar as doc_id, name, birth_date, address.city as city, weight_kg, allergies,
        note, to_json(patient)::varchar as doc
    from patient
"""

FIRST_ARRIVALS = f"""
    select {USER} from stored_users
    union all (
        select {USER} from ({VALID_USERS}) anti join stored_users using (email)
        qualify row_number() over (partition by email order by landed_at, response_id) = 1
    )
"""

LATEST_CITIES = LATEST_CITY_RECORDS

RUN_VERDICTS = f"""
    select run_id,
        case when bool_or({PASSES_THRESHOLD}) then 'accurate'
            when count(distinct model) >= 3 then 'inaccurate' else 'pending' end as verdict,
        count(distinct model) as models_reported,
        min(reported_at) filter ({PASSES_THRESHOLD}) as first_pass_at
    from model_metrics group by run_id
"""

HOURLY_HEALTH = """
    select feed, date_trunc('hour', fetched_at) as hour_start, count(*) as responses,
        count(*) - count(status) as timeouts,
        count(*) filter (status not between 200 and 299) as http_errors,
        count(*) filter (landed_at > fetched_at + interval 1 hour) as late
    from (
        select 'users' as feed, response_id, fetched_at, landed_at, status from user_responses
        union
        select 'cities', response_id, fetched_at, landed_at, status from city_responses
    )
    group by all
"""
