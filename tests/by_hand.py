"""Simple, easily verified Python reference implementations of jobs that SQL cannot express."""

import ast
from collections import Counter, defaultdict

from loadwright.plans.users.sql import VALID_USERS
from tests.support import run_sql, read_table_rows


def parse_dump(dump: str | None) -> tuple[str, list | None]:
    """Parse a dump with `ast.literal_eval` and return its outcome and records."""
    prefix = "[RealDictRow([('json_agg', "
    suffix = ")])]"
    if dump is None or not (dump.startswith(prefix) and dump.endswith(suffix)):
        return "unreadable", None
    try:
        value = ast.literal_eval(dump[len(prefix) : -len(suffix)])
    except (SyntaxError, ValueError, TypeError):
        return "unreadable", None
    if value is None:
        return "no_rows", []
    if isinstance(value, list) and all(isinstance(record, dict) for record in value):
        return "repaired", value
    return "unreadable", None


def find_connected_components(edges) -> list[frozenset]:
    """Find the connected components of a graph by merging node sets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(set(component_by_node.values()))


def simulate_runs(data_dir) -> tuple[list[dict], set[str]]:
    """Replay the runs sequentially and return their outcomes and the emails in the final table."""
    start_times, slots_by_run = {}, defaultdict(dict)
    for row in read_table_rows(data_dir, "user_responses"):
        start_times[row["run_id"]] = min(
            row["fetched_at"], start_times.get(row["run_id"], row["fetched_at"])
        )
    for user in run_sql(data_dir, f"{VALID_USERS} order by fetched_at, response_id"):
        slots_by_run[user["run_id"]][user["slot"]] = user["email"]
    stored_emails = {row["email"] for row in read_table_rows(data_dir, "stored_users")}
    outcomes = []
    for run_id in sorted(start_times, key=lambda run_id: (start_times[run_id], run_id)):
        emails = {slots_by_run[run_id].get(slot) for slot in range(1, 6)}
        if None in emails:
            outcome = "incomplete"
        elif len(emails) < 5 or emails & stored_emails:
            outcome = "conflict"
        else:
            outcome = "committed"
            stored_emails |= emails
        outcomes.append(
            {"run_id": run_id, "outcome": outcome, "users_after": len(stored_emails)}
        )
    return outcomes, stored_emails


def simulate_strict_inserts(data_dir, username_by_email: dict[str, str]) -> list[dict]:
    """Insert complete runs into `username_by_email` in order and return each slot's outcome."""
    slots_by_run, rows = defaultdict(dict), []
    for user in run_sql(data_dir, f"{VALID_USERS} order by fetched_at, response_id"):
        slots_by_run[user["run_id"]][user["slot"]] = user
    for run_id in sorted(
        run_id
        for run_id in slots_by_run
        if slots_by_run[run_id].keys() >= {1, 2, 3, 4, 5}
    ):
        outcome = "inserted"
        for slot in range(1, 6):
            email = slots_by_run[run_id][slot]["email"]
            if outcome != "inserted":
                outcome = "not_tried"
            elif email in username_by_email:
                outcome = "duplicate"
            else:
                username_by_email[email] = slots_by_run[run_id][slot]["username"]
            rows.append(
                {"run_id": run_id, "slot": slot, "email": email, "outcome": outcome}
            )
    return [
        row | {"stored_username": username_by_email.get(row["email"])} for row in rows
    ]


def collect_disease_sets(data_dir, predicate: str = "true") -> dict[int, set[int]]:
    """Map each patient ID to its disease IDs, ignoring unknown patients and diseases."""
    query = f"""
        select patient_id, list(disease_id) as diseases from patient_disease
        where patient_id in (select id from patient) and disease_id in (select id from disease)
            and {predicate}
        group by patient_id
    """
    return {row["patient_id"]: set(row["diseases"]) for row in run_sql(data_dir, query)}


def find_frequent_itemsets(baskets: list[set], min_count: float) -> dict[tuple, int]:
    """Count itemsets found in at least `min_count` baskets, extending them one item at a time."""
    support_counts = {}
    baskets_by_itemset = {(): baskets}
    while baskets_by_itemset:
        next_level = {}
        for itemset, matches in baskets_by_itemset.items():
            item_counts = Counter(
                item for basket in matches for item in basket if (item,) > itemset[-1:]
            )
            for item in (
                item for item, count in item_counts.items() if count >= min_count
            ):
                next_level[(*itemset, item)] = [
                    basket for basket in matches if item in basket
                ]
        support_counts |= {
            itemset: len(matches) for itemset, matches in next_level.items()
        }
        baskets_by_itemset = next_level
    return support_counts
