"""A sampled Pitman-Yor bigram model, stored as two tables, that scores new text without refitting.

Scoring first aggregates the input to distinct bigrams and joins the model to those only. Each
bigram's probability is then joined back to the texts that contain it, using the bigram's row count
to handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauda.functions.numbers import total
from lauda.llm import arrays
from lauda.llm.columns import ColumnOrName, null_to_empty, select_as
from lauda.llm.restaurants import ModelParams, Sweep, tokenise
from lauda.llm.seating import Prior
from lauda.operators.joins import lookup
from lauda.session import materialize, create_literal_df
from lauda.sources.store import TableStore

PAIR_SCHEMA = "context long, word long, count long, tables array<long>"
WORD_SCHEMA = "word long, count long, customers array<long>, tables array<long>, own_tables array<long>"

_PRIOR_SCHEMA = "struct<discount double, strength double>"
_MODEL_PARAMS_SCHEMA = f"contexts {_PRIOR_SCHEMA}, parent {_PRIOR_SCHEMA}, tokens long, types long, seed long"
_SWEEP_SCHEMA = "number long, customers long, tables long"
_PAIR_COLUMNS = ["context", "word"]
_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class BigramModel:
    """Materialized ``pairs`` and ``words`` tables, with one array element per entry in ``sweeps``.

    Columns follow Chinese restaurant process terminology. Each pair has a ``count`` and a number of
    ``tables``. Each word has a ``count``, its ``customers`` and ``tables`` in the parent
    restaurant, and ``own_tables``, the table count of the restaurant where it is the context.
    """

    pairs: DataFrame
    words: DataFrame
    franchise: ModelParams
    sweeps: tuple[Sweep, ...]

    def score(
        self,
        docs: DataFrame,
        *,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, log10 ``score`` and ``perplexity`` per row.

        Texts are not truncated, and a null or empty text is scored as a single end token. Null ids
        and duplicate rows are preserved, and identical texts get identical scores. Other columns
        are ignored, and empty input returns no rows.
        """
        row_id = F.monotonically_increasing_id()
        rows_df = materialize(
            select_as(docs, row=row_id, doc_id=doc_id, text=null_to_empty(text))
        )
        pair_counts_df = _count_pairs_by_row(rows_df)
        sample_indices = range(len(self.sweeps))
        mean_prob = sum(F.col("probabilities")[i] for i in sample_indices) / len(
            sample_indices
        )
        # Cast to decimal so that the sum does not depend on aggregation order.
        log_prob = F.log10(mean_prob).cast("decimal(15, 12)").alias("log_probability")
        pair_probs_df = materialize(
            self._predict(pair_counts_df).select(
                *_PAIR_COLUMNS, "rows", "known", log_prob
            )
        )
        row_totals_df = (
            lookup(
                pair_counts_df, pair_probs_df, _PAIR_COLUMNS, "inner", frequency="rows"
            )
            .groupBy("row")
            .agg(
                F.sum("uses").alias("n_tokens"),
                total(F.when(F.col("known"), F.col("uses"))).alias("n_known"),
                F.sum(F.col("uses") * F.col("log_probability"))
                .cast("double")
                .alias("score"),
            )
        )
        scored_df = rows_df.drop("text").join(row_totals_df, "row").drop("row")
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def perplexity_by_sweep(
        self, docs: DataFrame, *, text: ColumnOrName = "text"
    ) -> DataFrame:
        """Return the corpus-level ``perplexity`` for each ``sweep``, or no rows for empty input.

        On held-out texts, perplexity plateaus once the burn-in is long enough.
        """
        predictions_df = self._predict(
            _count_pairs_by_row(select_as(docs, row=F.lit(0), text=null_to_empty(text)))
        )
        samples_df = predictions_df.select(
            "uses", F.posexplode("probabilities").alias("sample", "p")
        )
        sweep_number = F.lit([sweep.number for sweep in self.sweeps])[F.col("sample")]
        mean_log_prob = F.sum(F.col("uses") * F.log("p")) / F.sum("uses")
        return samples_df.groupBy(sweep_number.alias("sweep")).agg(
            F.exp(-mean_log_prob).alias("perplexity")
        )

    def save(self, store: TableStore, name: str) -> None:
        """Save the model under ``name``, atomically replacing all tables of any earlier version."""
        tables = {
            "pairs": self.pairs,
            "words": self.words,
            "franchise": create_literal_df(
                store.spark, [self.franchise], _MODEL_PARAMS_SCHEMA
            ),
            "sweeps": create_literal_df(store.spark, self.sweeps, _SWEEP_SCHEMA),
        }
        with store.new_version(name) as path:
            TableStore(store.spark, path).write_all(tables)

    @classmethod
    def load(cls, store: TableStore, name: str) -> BigramModel:
        """Load the latest model saved under ``name``."""
        model_store = TableStore(store.spark, store.location(name))
        context_prior, parent_prior, *sizes_and_seed = model_store.read(
            "franchise"
        ).first()
        params = ModelParams(
            Prior(*context_prior), Prior(*parent_prior), *sizes_and_seed
        )
        sweeps = sorted(Sweep(*row) for row in model_store.read("sweeps").collect())
        return cls(
            model_store.read("pairs"), model_store.read("words"), params, tuple(sweeps)
        )

    def _predict(self, pair_counts_df: DataFrame) -> DataFrame:
        """Return ``rows``, ``uses``, ``probabilities`` and a ``known`` word flag per distinct pair."""
        distinct_pairs_df = materialize(
            pair_counts_df.groupBy(*_PAIR_COLUMNS).agg(
                F.count("*").alias("rows"), F.sum("uses").alias("uses")
            )
        )
        model_pairs_df = self.pairs.withColumnsRenamed(
            {"count": "pair_count", "tables": "pair_tables"}
        )
        contexts_df = select_as(
            self.words, context="word", context_count="count", own_tables="own_tables"
        )
        joined_df = lookup(
            distinct_pairs_df.join(model_pairs_df, _PAIR_COLUMNS, "left"),
            contexts_df,
            ["context"],
        )
        joined_df = lookup(joined_df, self.words.drop("own_tables"), ["word"]).fillna(0)

        def compute_probability(sample_index: int, sweep: Sweep) -> Column:
            def get_sample_count(name: str) -> Column:
                return F.coalesce(F.col(name)[sample_index], F.lit(0))

            uniform_prob = 1 / (self.franchise.types + 1)
            parent_prob = self.franchise.parent.predict(
                get_sample_count("customers"),
                get_sample_count("tables"),
                sweep.customers,
                sweep.tables,
                uniform_prob,
            )
            pair_stats = F.col("pair_count"), get_sample_count("pair_tables")
            context_stats = F.col("context_count"), get_sample_count("own_tables")
            return self.franchise.contexts.predict(
                *pair_stats, *context_stats, parent_prob
            )

        probabilities = F.array(
            *(
                compute_probability(*indexed_sweep)
                for indexed_sweep in enumerate(self.sweeps)
            )
        )
        is_known = (F.col("count") > 0).alias("known")
        return joined_df.select(
            *distinct_pairs_df.columns, is_known, probabilities.alias("probabilities")
        )


def _count_pairs_by_row(df: DataFrame) -> DataFrame:
    """Count each pair's occurrences (``uses``) per ``row``, aggregated within each text block."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[row_slice]
                for row_slice in arrays.iter_row_slices(batch["text"], _BLOCK_BYTES)
            ):
                hashes, tokens, row_indices = tokenise(block["text"])
                words = hashes.view(np.int64)[tokens]
                row_ids = block["row"].cast("int64").take(row_indices)
                # The previous text's end token serves as the context for each text's first word.
                pairs = pa.table(
                    {"row": row_ids, "context": np.roll(words, 1), "word": words}
                )
                pair_counts = pairs.group_by(pairs.column_names, False).aggregate(
                    [([], "count_all")]
                )
                yield from pair_counts.rename_columns(
                    {"count_all": "uses"}
                ).to_batches()

    schema = "row long, context long, word long, uses long"
    return df.select("row", "text").mapInArrow(count_pairs, schema)
