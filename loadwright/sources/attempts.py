"""Retry service requests until a response is valid, persisting each attempt before validation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, xxhash64

from loadwright.operators.constraints import TableSpec
from loadwright.sinks.inbox import unapplied
from loadwright.sinks.tables import Table
from loadwright.sources.http import Service, ask, in_waves, landing_table
from loadwright.storage import materialize


class AttemptLog:
    """A persistent log of the raw response and validation result of each request attempt.

    `validate` takes responses and adds a `reason` column explaining any rejection. Each response
    is validated only once, and a request is not retried once it has a valid response.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        service: Service,
        validate: Callable[[DataFrame], DataFrame],
        folder: str,
    ):
        self._requests = materialize(requests_df.distinct())
        self._key = requests_df.columns
        self._service, self._screen = service, validate
        self._landed = landing_table(requests_df, f"{folder}/attempts", "attempts")
        columns = dict(validate(self.responses()).dtypes)
        self._judged = Table(
            requests_df.sparkSession, f"{folder}/screened", TableSpec(columns)
        )
        self._judge_landed()

    def responses(self) -> DataFrame:
        """Return the raw responses to these requests, each with its own `response_id`."""
        return self._as_responses(
            self._landed.read().join(self._requests, self._key, "left_semi")
        )

    def history(self) -> DataFrame:
        """Return all responses with their validation results, including those of earlier runs."""
        return self._judged.read()

    def answers(self) -> DataFrame:
        """Return `history` filtered to these requests. `attempts` holds the attempt number."""
        return self.history().join(self._requests, self._key, "left_semi")

    def ask_once(self) -> None:
        """Send each request that has not been attempted yet, without retries."""
        self._ask(self._unanswered().filter("earlier = 0"), most=1)

    def ask_until_usable(self) -> None:
        """Send the requests that lack a valid response, for up to `max_series` retry rounds."""
        rounds = 0
        while rounds < self._service.max_series and self._ask(self._unanswered()):
            rounds += 1

    def _unanswered(self) -> DataFrame:
        progress_df = (
            self._judged.read()
            .groupBy(self._key)
            .agg(
                F.max("attempts").alias("earlier"),
                bool_or(isnull("reason")).alias("done"),
            )
        )
        pending_df = self._requests.join(progress_df, self._key, "left").filter(
            "done is not true"
        )
        return pending_df.select(
            *self._key, coalesce("earlier", lit(0)).alias("earlier")
        )

    def _ask(self, requests_df: DataFrame, most: int | None = None) -> bool:
        """Run one retry round and return whether any attempt was made.

        Within a round, a request is not retried after a successful status.
        """
        attempt_count = 0
        requests_df = materialize(requests_df)
        for batch_df in in_waves(requests_df, requests_df.count(), self._service):
            prepared_df = self._service.resume(batch_df)
            responses_df = ask(
                prepared_df, self._key, self._service, every=True, most=most
            )
            attempt_count += self._landed.append(responses_df, check_key=False)
        self._judge_landed()
        return attempt_count > 0

    def _judge_landed(self) -> None:
        raw_df, label = unapplied(self._landed, self._judged, "attempts")
        if label:
            self._judged.append(self._screen(self._as_responses(raw_df)), label)

    def _as_responses(self, raw_df: DataFrame) -> DataFrame:
        responses_df = raw_df.withColumn(
            "response_id", xxhash64(*self._key, "attempts")
        )
        return responses_df.withColumn("landed_at", col("fetched_at")).drop("succeeded")
