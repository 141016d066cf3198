"""Template-based line deduplication across documents: notices, menus, signatures, log lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    countDistinct,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.llm.tables import document_key
from nadirflow.llm.template_tree import TemplateTree
from nadirflow.llm.words import WORD_PATTERN
from nadirflow.sources.workspace import materialize


@dataclass(frozen=True)
class LineDedup:
    """Drops lines whose template occurs in at least `min_documents` documents.

    Lines with more than `long_words` words are unlikely to match by chance, so their threshold is
    two documents.

    With `keep_first`, each template's lines are retained in the document with the smallest doc_id,
    so frequently copied text isn't removed from the corpus entirely. A template's representative
    line counts as a member even if it was assigned to another template, and is removed if either
    template drops it.

    Lines are split on line feeds, and blank lines are always retained. Null text stays null, and
    text with all its lines dropped becomes empty. Rows with the same doc_id and text count as one
    document and get the same result; null doc_ids sort last. Texts and lines have no length limit.
    Other columns don't affect the result, regardless of name. Empty input gives an empty result.
    """

    min_documents: int = 3
    keep_first: bool = True
    tree: TemplateTree = TemplateTree()
    long_words: int = 50

    def report(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, deduplicated text and dropped_lines (zero-based line numbers) per row."""
        rewritten = self._rewrite(documents.select("doc_id", "text"))
        return rewritten.select("row.doc_id", "text", "dropped_lines")

    def clean(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with the deduplicated text, preserving all rows and other columns."""
        rewritten = self._rewrite(documents)
        row = col("row").withField("text", col("text"))
        return rewritten.select(row.alias("row")).select("row.*")

    def templates(self, documents: DataFrame) -> DataFrame:
        """Return each recurring template, with variable fields masked as <*>, and n_documents."""
        parsed, _, recurring = self._recurring(documents)
        variable_positions = parsed.select(
            "template", explode_outer("variables").alias("at")
        )
        variable_positions = variable_positions.groupBy("template").agg(
            collect_set("at").alias("variables")
        )
        first_occurrences = recurring.join(variable_positions, "template").select(
            "first.*", "variables", "n_documents"
        )
        examples = first_occurrences.join(
            documents.select(document_key(), "text"), "identity"
        )
        line = split("text", "\n")[col("line_number")]
        tokens = transform(
            regexp_extract_all(line, lit(WORD_PATTERN), 0),
            lambda token, position: when(
                array_contains("variables", position), "<*>"
            ).otherwise(token),
        )
        return examples.select(array_join(tokens, " ").alias("template"), "n_documents")

    def _recurring(
        self, documents: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the parsed lines, the line-to-template matches and the recurring templates."""
        lines = materialize(self.tree.lines(documents), "lines")
        parsed = self.tree.templates(documents, lines, self.min_documents)
        parsed = materialize(parsed, "parsed_lines")
        members = parsed.withColumn("line_key", explode(array("line_key", "template")))
        line_templates = members.groupBy("line_key", "n_tokens").agg(
            collect_set("template").alias("fits")
        )
        matched = salted_lookup_join(
            lines.drop("leaf"),
            materialize(line_templates, "line_templates"),
            "line_key",
        )
        matched = matched.withColumn("template", explode("fits")).drop(
            "line_key", "fits"
        )
        matched = materialize(matched, "matched_lines")
        template_counts = matched.groupBy("template", "n_tokens").agg(
            countDistinct("identity").alias("n_documents"),
            F.min(struct("identity", "line_number")).alias("first"),
        )
        is_long_duplicate = (col("n_tokens") > self.long_words) & (
            col("n_documents") > 1
        )
        recurring = template_counts.filter(
            is_long_duplicate | (col("n_documents") >= self.min_documents)
        )
        return parsed, matched, materialize(recurring, "recurring_templates")

    def _rewrite(self, documents: DataFrame) -> DataFrame:
        _, matched, recurring = self._recurring(documents)
        first_documents = recurring.select(
            "template", col("first.identity").alias("owner")
        )
        lines_to_drop = salted_lookup_join(matched, first_documents, "template")
        if self.keep_first:
            lines_to_drop = lines_to_drop.filter(col("identity") != col("owner"))
        dropped_indices = sort_array(collect_set("line_number")).alias("dropped_lines")
        df = documents.select(struct("*").alias("row"), document_key())
        df = df.join(
            lines_to_drop.groupBy("identity").agg(dropped_indices), "identity", "left"
        )

        has_dropped_lines = col("dropped_lines").isNotNull()
        df = df.withColumn("lines", when(has_dropped_lines, split("row.text", "\n")))
        retained_indices = array_except(
            sequence(lit(0), size("lines") - 1), "dropped_lines"
        )
        text = array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        )
        return df.select(
            "row",
            when(has_dropped_lines, text).otherwise(col("row.text")).alias("text"),
            coalesce("dropped_lines", array()).alias("dropped_lines"),
        )
