"""DuckDB SQL queries for the expected output of the training run evaluation jobs."""

PASSES_THRESHOLD = "coalesce(accuracy > 0.5 and not isnan(accuracy), false)"

MODEL_RUN_VERDICTS = f"""
    select run_id, if(bool_or({PASSES_THRESHOLD}), 'accurate', 'inaccurate') as verdict
    from model_metrics group by run_id
"""

BEST_MODEL_PER_RUN = """
    with ranked as (
        select run_id, list(model order by score desc, model) as models,
            list(score order by score desc) as scores
        from (
            select run_id, model, max(accuracy) as score from model_metrics
            where not isnan(accuracy) group by all
        )
        group by run_id
    )
    select run_id, coalesce(len(models), 0) as models_scored, models[1] as best_model,
        scores[1] as best_accuracy, scores[1] - scores[2] as margin
    from (select distinct run_id from model_metrics) left join ranked using (run_id)
"""

MODEL_DAILY_SUMMARY = f"""
    with days as (
        select day, count(*) as runs, count(*) filter (accurate) as accurate_runs
        from (
            select min(reported_at)::date as day, bool_or({PASSES_THRESHOLD}) as accurate
            from model_metrics group by run_id
        )
        group by day
    )
    select *, sum(accurate_runs) over last_week / sum(runs) over last_week as week_share
    from days
    window last_week as (order by day range interval 6 days preceding)
"""
