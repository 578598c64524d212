"""A lease in the store, which keeps a second process from running a job that is running already."""

import atexit
import json
import threading
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gavel.sources import files

# A lease that is not renewed within this timeout expires, and its holder is presumed dead.
LEASE_SECONDS = 60


@dataclass(frozen=True)
class Lease:
    """A job lease. The latest numbered claim file is valid as long as its holder keeps updating its mtime."""

    claims: files.Journal
    claim: str
    touch: Callable[[float], None]

    @classmethod
    def take(cls, spark: SparkSession, folder: str) -> "Lease":
        """Acquire the lease in ``folder`` for this session, or raise if another session holds it."""
        claims = files.Journal(spark, folder)
        session_id = (
            f"{spark.sparkContext.applicationId}/{spark._jsparkSession.hashCode()}"
        )
        last_claim_path = claims.last_path()
        if (
            last_claim_path
            and time.time() - files.get_mtime(spark, last_claim_path) < LEASE_SECONDS
        ):
            holder = json.loads(files.read_text(spark, last_claim_path))["holder"]
            if holder != session_id:
                raise RuntimeError(
                    f"The job is running already in {holder}, which holds the lease {last_claim_path}."
                )
        claim_path = claims.add_after(last_claim_path, holder=session_id)
        return cls(claims, claim_path, files.make_mtime_setter(spark, claim_path))

    def check_held(self) -> None:
        """Raise if the lease expired (e.g. during a long pause) and another process has acquired it."""
        if self.claims.last_path() != self.claim:
            raise RuntimeError(
                f"Another process has taken over the lease {self.claim}."
            )

    def release(self) -> None:
        """Expire the lease so that another process can acquire it immediately."""
        self.touch(0)

    def hold_during(self, query: StreamingQuery) -> None:
        """Renew the lease in the background, and release it when ``query`` or the process ends."""

        def renew() -> None:
            try:
                with suppress(StreamingQueryException):
                    while not query.awaitTermination(LEASE_SECONDS / 4):
                        self.touch(time.time())
            finally:
                self.release()
                atexit.unregister(self.release)

        atexit.register(self.release)
        threading.Thread(target=renew, daemon=True).start()
