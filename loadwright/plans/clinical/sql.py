"""DuckDB SQL queries for the expected output of the clinical jobs."""

LINKS = """
    select l.*, d.id as known_disease, d.name as disease_name,
        p.id as known_patient, p.sex, p.address.country as country
    from patient_disease l
    left join disease d on d.id = l.disease_id
    left join patient p on p.id = l.patient_id
"""

_PATIENT_DISEASE_PAIRS = f"""
    select distinct patient_id, disease_id, disease_name, sex, country from ({LINKS})
    where known_disease is not null and known_patient is not null
"""

FLAT_PATIENT_SELECT_LIST = """
    id, sex, name, birth_date, address.city as address_city, address.postcode as address_postcode,
    address.country as address_country, insured, weight_kg, allergies, note
"""

DIAGNOSES_PER_DISEASE = f"""
    select known_disease as disease_id, disease_name as name_disease, count(*) as number_pacients
    from ({LINKS}) group by known_disease, disease_name
"""

DISEASE_COUNTS = f"""
    select name_disease as "Name of Disease", number_pacients as "Number of Pacients"
    from ({DIAGNOSES_PER_DISEASE})
"""

DISEASE_COUNTS_JSON_EXPORT = (
    f"select name_disease, number_pacients from ({DIAGNOSES_PER_DISEASE})"
)

DISEASE_COUNTS_JSON = f"""
    select to_json(list(report order by name_disease nulls first, number_pacients))::varchar as json
    from ({DISEASE_COUNTS_JSON_EXPORT}) report
"""

DISEASE_BY_SEX = f"""
    select count(*) filter (sex = 'F') as "Cataract Females",
        count(*) filter (sex = 'M') as "Cataract Males"
    from ({LINKS}) where disease_name = 'Cataract'
"""

COUNTRIES_EXPORT = (
    "select iso, name, capital, continent, population, phone from countries"
)

CLINICAL_REPORTS_RUN = f"""
    select 'data_cataracts_sex' as report, 'Cataract Females,Cataract Males' as header,
        1::bigint as row_count, "Cataract Females" + "Cataract Males" as total
    from ({DISEASE_BY_SEX})
    union all
    select 'data_diseases', 'Name of Disease,Number of Pacients', count(*),
        (select count(*) from patient_disease)
    from ({DISEASE_COUNTS})
    union all
    select 'data_countries', 'iso,name,capital,continent,population,phone', count(*), null
    from countries
"""

CATARACT_FEMALE_COHORT = f"""
    select patient_id, p.name, p.birth_date, count(*) as diagnoses,
        min(diagnosed_at) as first_diagnosed_at
    from ({LINKS}) l join patient p on p.id = patient_id
    where disease_name = 'Cataract' and p.sex = 'F'
    group by all
"""

DISEASE_BY_SEX_COUNTS = f"""
    select d.id as disease_id, d.name, count(*) filter (sex = 'F') as females,
        count(*) filter (sex = 'M') as males,
        count(known_disease) filter (coalesce(sex, '') not in ('F', 'M')) as others,
        count(distinct known_patient) as patients
    from disease d left join ({LINKS}) on known_disease = d.id
    group by d.id, d.name
"""

DISEASE_PREVALENCE_BY_COUNTRY = f"""
    select iso, row_number() over (partition by iso order by patients desc, disease_id) as rank,
        disease_id, disease_name, patients,
        patients / (select count(*) from patient p where p.address.country = iso) as share
    from (
        select iso, disease_id, disease_name, count(*) as patients
        from ({_PATIENT_DISEASE_PAIRS}) join countries on iso = country group by all
    )
    qualify rank <= 10
"""

DIAGNOSIS_GEOGRAPHY_TOTALS = f"""
    select 3 - bit_count(grouping(continent, iso, sex)) as level, continent, iso, sex,
        count(*) as diagnoses, count(distinct patient_id) as patients
    from ({LINKS}) left join countries on iso = country
    group by rollup (continent, iso, sex)
    having count(*) > 0
"""

DISEASE_WEEKLY_TREND = """
    with dated as (
        select disease_id, patient_id, date_trunc('week', diagnosed_at)::date as week_start
        from patient_disease semi join disease on id = disease_id
        where diagnosed_at is not null
    ),
    weeks as (
        select disease_id, week_start, count(*) as diagnoses,
            count(distinct patient_id) filter (week_start = first_week) as new_patients
        from (
            select *, min(week_start) over (partition by disease_id, patient_id) as first_week
            from dated
        )
        group by all
    )
    select w.*, coalesce(before.diagnoses, 0) as previous_week,
        (sum(w.diagnoses) over (partition by w.disease_id order by w.week_start))::bigint
            as running_total
    from weeks w left join weeks as before
        on before.disease_id = w.disease_id and before.week_start = w.week_start - 7
"""

LINK_INTEGRITY_AUDIT = f"""
    with links as ({LINKS})
    select 'null_patient_id' as check_name, count(*) as checked,
        count(*) - count(patient_id) as violations from links
    union all select 'unknown_patient_id', count(*), count(patient_id) - count(known_patient)
        from links
    union all select 'null_disease_id', count(*), count(*) - count(disease_id) from links
    union all select 'unknown_disease_id', count(*), count(disease_id) - count(known_disease)
        from links
    union all select 'repeated_pair', (select count(*) from links),
        count(*) - count(distinct (patient_id, disease_id))
        from links where patient_id is not null and disease_id is not null
    union all select 'unlinked_patient', count(*),
        count(*) - (select count(distinct known_patient) from links) from patient
    union all select 'unlinked_disease', count(*),
        count(*) - (select count(distinct known_disease) from links) from disease
"""

PATIENT_FULL_EXPORT = f"""
    select row_number() over (order by id) - 1 as row_index, {FLAT_PATIENT_SELECT_LIST} from patient
"""

PATIENT_SAMPLE_EXPORT = f"{PATIENT_FULL_EXPORT} order by id limit 20"

DISEASE_PATIENT_JSON_PAGES = f"""
    select disease_id, page, count(*) as patients, min(patient_id) as first_id,
        max(patient_id) as last_id,
        to_json(list(struct_pack(id := patient_id, sex) order by patient_id))::varchar as json
    from (
        select *, (row_number() over (partition by disease_id order by patient_id) - 1) // 1000 + 1
            as page
        from ({_PATIENT_DISEASE_PAIRS})
    )
    group by all
"""

DIAGNOSIS_DETAILS = f"""
    select patient_id, disease_id, diagnosed_at, disease_name, sex, country,
        known_disease is not null as disease_known, known_patient is not null as patient_known
    from ({LINKS})
"""

DIAGNOSIS_SERIAL_IDS = """
    select row_number() over (order by recorded_at nulls last, patient_id nulls last,
        disease_id nulls last, diagnosed_at nulls last) as id, *
    from patient_disease
"""

DIAGNOSIS_LATEST_DAY_LOAD = f"""
    select recorded_at::date as day, patient_id, disease_id, disease_name, diagnosed_at, recorded_at
    from ({LINKS})
    where recorded_at::date = (select max(recorded_at)::date - 1 from patient_disease)
"""

DIAGNOSIS_LATE_DAY_REWRITE = """
    select day, stored_rows - second_rows as first_rows, second_rows, stored_rows,
        case second_rows when 0 then 'kept' when stored_rows then 'created' else 'rewritten' end
            as action
    from (
        select diagnosed_at::date as day, count(*) as stored_rows,
            count(*) filter (recorded_at >= '2020-03-01') as second_rows
        from patient_disease where diagnosed_at is not null group by all
    )
"""

DISEASE_COUNTS_INCREMENTAL = """
    with links as (
        select date_trunc('month', recorded_at)::date as month, disease_id from patient_disease
    )
    select delivery, disease_id, count(*) filter (month = delivery) as added, count(*) as total
    from (select distinct month as delivery from links) join links on month <= delivery
    group by all
"""

DISEASE_PAIRS = f"""
    with pairs as (
        select *, count(*) over (partition by disease_id) as own from ({_PATIENT_DISEASE_PAIRS})
    )
    select a.disease_id as disease_a, b.disease_id as disease_b, count(*) as patients,
        count(*) * (select count(distinct patient_id) from pairs) / any_value(a.own * b.own) as lift
    from pairs a join pairs b on a.patient_id = b.patient_id and a.disease_id < b.disease_id
    group by a.disease_id, b.disease_id
"""
