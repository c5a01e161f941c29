"""Storage layout of the data lake."""

from dataclasses import dataclass

# Key prefixes inside a landing bucket.
RAW_ZONE = "raw/"
ARCHIVE_ZONE = "archived/"
QUARANTINE_ZONE = "rejected/"


@dataclass(frozen=True)
class Lake:
    """Storage paths and catalog database for a data lake.

    Attributes:
        root: The root directory for tables, logs and results.
        store: The prefix that turns `<bucket>/<key>` into a URI: `s3://` for an object store,
            or a directory with one subdirectory per bucket.
        database: The catalog database that the curated tables are registered in.
        buckets: The landing buckets. If empty, any bucket in the store is accepted.
        inventory: An optional Parquet directory with the store's upload inventory. A file that
            matches a `path` in the inventory takes that upload's id, key and timestamp.
    """

    root: str
    store: str
    database: str = "shop"
    buckets: tuple[str, ...] = ()
    inventory: str | None = None

    @property
    def processed(self) -> str:
        """Path to the curated tables, including their history and load logs."""
        return f"{self.root}/processed"

    @property
    def rejected(self) -> str:
        """Path to the rows rejected for a missing key, with one JSON log per dataset."""
        return f"{self.root}/rejected"

    @property
    def results(self) -> str:
        """Path to the exported SQL query results."""
        return f"{self.root}/results"

    @property
    def admitted(self) -> str:
        """Path to the arrival events that passed validation."""
        return f"{self.root}/admitted"

    @property
    def verdicts(self) -> str:
        """Path to the validation results for each arrival event."""
        return f"{self.root}/runs/verdicts"

    @property
    def inspections(self) -> str:
        """Path to the inspection results for each file opened during validation."""
        return f"{self.root}/runs/inspections"

    @property
    def manifests(self) -> str:
        """Path to the manifests listing the files planned for each ingestion run."""
        return f"{self.root}/runs/manifests"

    @property
    def outcomes(self) -> str:
        """Path to the per-file outcomes of completed ingestion runs."""
        return f"{self.root}/runs/outcomes"

    @property
    def locks(self) -> str:
        """Path to the locks that serialize concurrent runs of the same job."""
        return f"{self.root}/runs/_locks"

    @property
    def notices(self) -> str:
        """Path to the success and failure notifications read by email or paging services."""
        return f"{self.root}/runs/notices"
