"""An index of lines shared across documents, with incremental inserts and deletes.

    holders   maps each line to the documents containing it, by the SHA-256 `digest` of its key
    counts    per line, the exact document count and the highest document key (`keeper`)
    filters   per shard, a cuckoo filter of the common lines

The filters use a few bytes per common line and let nearly all other lines skip the exact lookup.
The counts determine when a line is added to or removed from its filter, so only true members are
ever deleted.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import folders
from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    build_document_key,
    materialize_to_path,
    text_bytes,
)
from loadbay.llm.cuckoo import CuckooFilter
from loadbay.llm.tasks import (
    arrow_schema,
    rows_to_batch,
    flat_map_rows,
    map_slices,
    map_slices_by_shard,
    batch_to_rows,
    find_run_bounds,
)
from loadbay.operators.joins import join_dimension

_LINES_SCHEMA = f"{DOC_KEY_SCHEMA}, digest binary, hash long, line_nos array<int>"
_FILTERS_SCHEMA = "shard long, table binary"
_PROBES_PER_TASK = 500_000


@dataclass(frozen=True)
class CommonLineRule:
    """Thresholds for classifying a line as common.

    A line is common if its key has at least `min_chars` code points and occurs in at least
    `min_documents` documents. The key is the line trimmed of ASCII whitespace, with A to Z
    lower-cased.
    """

    min_chars: int = 20
    min_documents: int = 3

    def lines(self, doc_no: int, text_hash: int, text: bytes) -> Iterator[tuple]:
        """Yield one row per distinct line key that meets `min_chars`, with its line numbers."""
        line_nos_by_key: dict[bytes, list[int]] = {}
        for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key.decode(errors="replace")) >= self.min_chars:
                line_nos_by_key.setdefault(key, []).append(line_no)
        for key, line_nos in line_nos_by_key.items():
            digest = hashlib.sha256(key).digest()
            yield doc_no, text_hash, digest, int.from_bytes(
                digest[:8], "big"
            ) >> 1, line_nos


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Updates return a new snapshot and leave this one usable."""

    rule: CommonLineRule
    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        rule: CommonLineRule = CommonLineRule(),
        shards: int | None = None,
    ) -> "LineIndex":
        """Index a corpus. Defaults to one shard per million distinct lines, and at least 16."""
        doc_lines = materialize_to_path(_get_distinct_document_lines(docs, rule))
        counts = materialize_to_path(_count_documents_per_line(doc_lines))
        shards = shards or max(16, counts.count() // 1_000_000)
        return cls(
            rule,
            shards,
            doc_lines,
            counts,
            materialize_to_path(
                _build_filters(_select_common_lines(counts, rule, shards))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load a saved index."""
        settings = json.loads(folders.read_text(spark, f"{path}/settings.json"))
        tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("holders", "counts", "filters")
        )
        return cls(CommonLineRule(**settings["rule"]), settings["shards"], *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last as a completion marker."""
        for name in ("holders", "counts", "filters"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps({"rule": asdict(self.rule), "shards": self.shards})
        folders.write_text(self.counts.sparkSession, f"{path}/settings.json", settings)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with `docs` added, skipping documents that are already indexed."""
        new_lines = materialize_to_path(
            _get_distinct_document_lines(docs, self.rule).join(
                self.holders.select(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left_anti"
            )
        )
        return self._recount(self.holders.unionByName(new_lines), new_lines)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Return a new index as if the documents with these `doc_id`s had never been inserted."""
        doc_nos = ids.select(build_document_key()[0]).distinct()
        deleted_doc_nos = broadcast_if_small(materialize_to_path(doc_nos))
        remaining = materialize_to_path(
            self.holders.join(deleted_doc_nos, "doc_no", "left_anti")
        )
        return self._recount(
            remaining, self.holders.join(deleted_doc_nos, "doc_no", "left_semi")
        )

    def surplus_lines(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return, per document key, sorted `line_nos` of common lines kept in another document."""
        common_lines = _select_common_lines(self.counts, self.rule, self.shards).select(
            "digest", "hash", "keeper"
        )
        candidates = self._suspects(docs, max_broadcast_bytes).withColumnRenamed(
            "digest", "own"
        )
        duplicate_lines = join_dimension(
            candidates, common_lines, "hash", "inner"
        ).filter(
            (F.col("own") == F.col("digest"))
            & (F.struct(*DOC_KEY_COLUMNS) != F.col("keeper"))
        )
        line_nos = F.sort_array(F.flatten(F.collect_set("line_nos")))
        return duplicate_lines.groupBy(DOC_KEY_COLUMNS).agg(line_nos.alias("line_nos"))

    def _recount(self, doc_lines: DataFrame, changed_lines: DataFrame) -> "LineIndex":
        """Recount the changed lines and update the filters for those that cross the threshold."""
        changed_digests = broadcast_if_small(
            materialize_to_path(changed_lines.select("digest").distinct()), 32
        )
        old_counts = self.counts.join(changed_digests, "digest", "left_semi")
        new_counts = materialize_to_path(
            _count_documents_per_line(
                doc_lines.join(changed_digests, "digest", "left_semi")
            )
        )
        counts = materialize_to_path(
            self.counts.join(changed_digests, "digest", "left_anti").unionByName(
                new_counts
            )
        )

        old_common, new_common = (
            _select_common_lines(line_counts, self.rule, self.shards).withColumn(
                "change", F.lit(delta)
            )
            for line_counts, delta in ((old_counts, -1), (new_counts, 1))
        )
        deltas = old_common.unionByName(new_common).groupBy("shard", "digest", "hash")
        deltas = deltas.agg(F.sum("change").alias("change")).filter("change <> 0")
        cogrouped = self.filters.groupBy("shard").cogroup(deltas.groupBy("shard"))
        updated_filters = materialize_to_path(
            cogrouped.applyInArrow(_update_filter, _FILTERS_SCHEMA)
        )
        shards_to_rebuild = broadcast_if_small(
            updated_filters.filter(F.isnull("table")).select("shard")
        )
        rebuilt_filters = _build_filters(
            _select_common_lines(counts, self.rule, self.shards).join(
                shards_to_rebuild, "shard"
            )
        )
        filters = materialize_to_path(
            updated_filters.dropna().unionByName(rebuilt_filters)
        )
        return replace(self, holders=doc_lines, counts=counts, filters=filters)

    def _suspects(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return candidate lines that match their shard's cuckoo filter.

        Filters are broadcast if small enough. Otherwise, the lines are shuffled by shard.
        """
        rule = self.rule
        shards = self.shards
        schema = arrow_schema(_LINES_SCHEMA)
        texts = docs.select(*build_document_key(), text_bytes())
        if (
            self.filters.agg(F.sum(F.length("table"))).first()[0] or 0
        ) > max_broadcast_bytes:
            return _probe_by_shard(
                flat_map_rows(texts, rule.lines, _LINES_SCHEMA), self.filters, shards
            )
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(
            dict(batch_to_rows(self.filters.toArrow()))
        )

        def probe_batch(batch):
            lines = rows_to_batch(
                (line for row in batch_to_rows(batch) for line in rule.lines(*row)),
                schema,
            )
            return lines.filter(
                _probe_filters(
                    lines["hash"].to_numpy(), broadcast_filters.value, shards
                )
            ).columns

        return map_slices(texts, probe_batch, _LINES_SCHEMA)


def _get_distinct_document_lines(docs: DataFrame, rule: CommonLineRule) -> DataFrame:
    lines = flat_map_rows(
        docs.select(*build_document_key(), text_bytes()), rule.lines, _LINES_SCHEMA
    )
    return lines.drop("line_nos").distinct()


def _count_documents_per_line(doc_lines: DataFrame) -> DataFrame:
    return doc_lines.groupBy("digest", "hash").agg(
        F.count("*").alias("n_documents"),
        F.max(F.struct(*DOC_KEY_COLUMNS)).alias("keeper"),
    )


def _compute_shard_id(shards: int) -> Column:
    """Derive the shard id from the high bits of the hash, which the filters do not use."""
    return F.shiftright("hash", 40) % shards


def _select_common_lines(
    counts: DataFrame, rule: CommonLineRule, shards: int
) -> DataFrame:
    common_lines = counts.filter(F.col("n_documents") >= rule.min_documents)
    return common_lines.withColumn("shard", _compute_shard_id(shards))


def _build_filter_row(shard: pa.Scalar, filter_bytes: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": [shard.as_py()], "table": pa.array([filter_bytes], pa.binary())}
    )


def _build_filters(common_lines: DataFrame) -> DataFrame:
    def build_shard_filter(key: tuple, lines: pa.Table) -> pa.Table:
        return _build_filter_row(
            key[0], CuckooFilter.holding(lines["hash"].to_pylist()).to_bytes()
        )

    return (
        common_lines.select("shard", "hash")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _FILTERS_SCHEMA)
    )


def _update_filter(key: tuple, stored: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply a shard's deletes and inserts. `table` is null if its filter is missing or full."""
    if not len(stored):
        return _build_filter_row(key[0], None)
    cuckoo = CuckooFilter(bytearray(stored["table"][0].as_py()))
    hashes = moves["hash"].to_numpy()
    is_insert = moves["change"].to_numpy() > 0
    cuckoo.delete(hashes[~is_insert].tolist())
    all_inserted = cuckoo.insert(hashes[is_insert].tolist())
    return _build_filter_row(key[0], cuckoo.to_bytes() if all_inserted else None)


def _probe_filters(
    hashes: np.ndarray, filters_by_shard: dict[int, bytes], shards: int
) -> np.ndarray:
    found = np.zeros(len(hashes), bool)
    if len(hashes):
        shard_ids = (hashes >> 40) % shards
        order = np.argsort(shard_ids)
        for indices in np.split(order, find_run_bounds(shard_ids[order])[0][1:]):
            if filter_bytes := filters_by_shard.get(shard_ids[indices[0]]):
                found[indices] = CuckooFilter(filter_bytes).contains(hashes[indices])
    return found


def _probe_by_shard(lines: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Probe a shard's lines in slices of a bounded size, each with its own copy of the filter."""

    def probe_slice(line_slice: pa.Table, stored: pa.Table) -> pa.Table:
        cuckoo = CuckooFilter(stored["table"][0].as_py())
        return line_slice.filter(
            cuckoo.contains(line_slice["hash"].to_numpy())
        ).drop_columns(["shard", "slice"])

    lines = materialize_to_path(lines.withColumn("shard", _compute_shard_id(shards)))
    return map_slices_by_shard(
        lines, filters, F.lit(1 / _PROBES_PER_TASK), probe_slice, _LINES_SCHEMA
    )
