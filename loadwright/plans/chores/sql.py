"""DuckDB reference queries for the single-step jobs."""

from loadwright.plans.clinical.sql import FLAT_PATIENT_SELECT_LIST
from loadwright.plans.feeds.sql import (
    CITY_ENVELOPES,
    CITY_RECORDS,
    USER_RECORDS,
    integer_at,
    text_at,
)
from loadwright.plans.training.sql import MODEL_DAILY_SUMMARY, MODEL_RUN_VERDICTS
from loadwright.plans.users.sql import USER

ALL_DIAGNOSES = "select * from patient_disease"

ALL_SCORES = "select * from model_metrics"

STORED_USERS = f"select {USER} from stored_users"

PUBLIC_CONNECTIONS = "select * exclude (password, extra) from service_connections"

FLAT_PATIENTS = f"select {FLAT_PATIENT_SELECT_LIST} from patient"

PATIENT_ADDRESSES = """
    select id as patient_id, address.city as city, address.country as country from patient
"""

PATIENT_ROSTER = """
    select id as "Patient", name as "Full Name", birth_date as "Date of Birth" from patient
"""

UNINSURED_PATIENTS = (
    "select id as patient_id, name from patient where sex = 'F' and not insured"
)

NAMED_DIAGNOSES = """
    select l.*, d.name as disease_name, p.name as patient_name
    from patient_disease l
    left join patient p on p.id = patient_id
    left join disease d on d.id = disease_id
"""

CLINICAL_TOTALS = """
    select (select count(*) from patient) as patients, (select count(*) from disease) as diseases,
        (select count(*) from patient_disease) as diagnoses
"""

PATIENTS_PER_COUNTRY = """
    select iso, c.name, count(*) as patients
    from patient p left join countries c on iso = p.address.country
    group by all
"""

PATIENTS_BY_SEX = """
    select count(*) filter (sex = 'F') as females, count(*) filter (sex = 'M') as males from patient
"""

DAILY_SERIES_AS_JSON = """
    select disease_id, year(day) as year,
        to_json(list(struct_pack(day, diagnoses) order by day))::varchar as json
    from (
        select disease_id, diagnosed_at::date as day, count(*) as diagnoses
        from patient_disease semi join disease on id = disease_id
        where diagnosed_at is not null group by all
    )
    group by all
"""

MODEL_DAY_VERDICTS = """
    select model, reported_at::date as day,
        if(bool_or(accuracy > 0.9 and not isnan(accuracy)), 'accurate', 'inaccurate') as verdict
    from model_metrics group by model, day
"""

NUMBERED_USERS = """
    select row_number() over (order by email) as id, email, username from stored_users
"""

NEWEST_DIAGNOSES = """
    select row_number() over (order by recorded_at desc nulls last, patient_id desc nulls last,
        disease_id desc nulls last, diagnosed_at desc nulls last) - 1 as row_index, *
    from patient_disease qualify row_index < 20
"""

RESPONSE_LOG = """
    select 'users' as feed, * exclude (body) from user_responses
    union all by name
    select 'cities' as feed, * exclude (body) from city_responses
"""

NULL_COUNTS = " union all ".join(
    f"select '{name}' as column_name, count(*) as checked, count(*) - count({name}) as violations "
    "from patient_disease"
    for name in ("patient_id", "disease_id", "diagnosed_at", "recorded_at")
)

REPEATED_SCORES = """
    select run_id, model, count(*) as incoming from model_metrics group by all having count(*) > 1
"""

DAILY_ENVELOPE_OUTCOMES = f"""
    select run_date, outcome, count(*) as responses from ({CITY_ENVELOPES}) group by all
"""

CONNECTION_TIMEOUTS = f"""
    select conn_id, {integer_at("timeout")} as timeout
    from (select *, case when json_valid(extra) then extra end as record from service_connections)
"""

FETCHED_EMAILS = f"""
    select response_id, {text_at("email")} as email from ({USER_RECORDS}) where position = 0
"""

CITY_STATIONS = f"""
    select response_id, position, {text_at("city")} as city, {integer_at("locations")} as stations
    from ({CITY_RECORDS})
"""

PATIENTS_AS_JSON = "select id, to_json(patient)::varchar as doc from patient"

ALLERGY_LITERALS = r"""
    select id as patient_id, '{' || array_to_string([
        case when allergy is null then 'NULL'
            when regexp_matches(allergy, '(?i)^(null)?$|[\s\v,{}"''\\]')
                then '"' || regexp_replace(allergy, '["\\]', '\\\0', 'g') || '"'
            else allergy end
        for allergy in allergies
    ], ',') || '}' as literal, allergies
    from patient
"""

CONNECTION_LIST = f"""
    select row_number() over (order by conn_id) - 1 as row_index, * from ({PUBLIC_CONNECTIONS})
"""

TRAINING_REPORT_SIZES = f"""
    select unnest(['run_verdicts', 'best_models']) as report, count(distinct run_id) as row_count
    from model_metrics
    union all
    select 'daily_summary', count(*) from ({MODEL_DAILY_SUMMARY})
"""

RUN_VERDICT_DOCUMENTS = f"""
    select 'verdicts' as index_name, run_id::varchar as doc_id, to_json(run)::varchar as doc
    from ({MODEL_RUN_VERDICTS}) run
"""

CONNECTION_DIRECTORY = "select conn_id, conn_type, host, port from service_connections"

FIRST_REPORTED_METRICS = """
    select * from model_metrics
    qualify row_number() over (
        partition by run_id, model order by reported_at, accuracy nulls first) = 1
"""

SCORES_BY_DAY = """
    select reported_at::date as day, * from model_metrics
    where reported_at::date < (select max(reported_at)::date from model_metrics)
"""
