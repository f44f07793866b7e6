"""DuckDB SQL queries for the expected output of the search jobs."""

from loadwright.plans.users.sql import LATEST_USERS

CONNECTIONS_INDEX_EXPORT = """
    select 'connections' as index_name, 'external' as doc_type, shown.*,
        to_json(shown)::varchar as doc
    from (select * exclude (password, extra) from service_connections) shown
"""

CONNECTION_ENDPOINTS = """
    select conn_id, generate_subscripts(hosts, 1) - 1 as position, unnest(hosts) as host,
        nullif(port, 0) as port, coalesce(login != '', false) as uses_login,
        "schema" as default_index
    from (select *, string_split(host, ',') as hosts from service_connections where host != '')
"""

USER_INDEX_UPSERT = f"""
    with newest as ({LATEST_USERS})
    select email as doc_id, response_id, first_name, last_name, country, username,
        to_json(struct_pack(first_name, last_name, country, username, email))::varchar as doc
    from (
        select * from newest
        union all by name
        select * from stored_users anti join newest using (email)
    )
"""

PATIENT_SEARCH_DOCUMENTS = """
    with histories as (
        select patient_id, list(struct_pack(disease_id, name)
            order by diagnosed_at nulls last, disease_id nulls last) as diagnoses
        from patient_disease left join disease on id = disease_id
        group by patient_id
    )
    select id as patient_id, coalesce(len(diagnoses), 0) as diagnosis_count,
        [diagnosis.disease_id for diagnosis in diagnoses] as disease_ids,
        to_json(struct_pack(id, name, sex, diagnoses))::varchar as doc
    from patient left join histories on histories.patient_id = id
"""
