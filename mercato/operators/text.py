"""Word tokens, word frequencies and top-k words of text lines.

Counting is a ``groupBy(word).count()``: Spark combines counts inside each
task before the shuffle, so even the most frequent word (several percent of
all tokens) crosses the network once per task, not once per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import ALPHA_WORD, ASCII_SPACE, UNICODE_SPACE, keep_token, split_tokens
from mercato.session import reliable_checkpoint


def word_tokens(lines: DataFrame, mode: str, column: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence under ``mode`` (``loose``, ``alpha`` or ``raw``).

    ``keep`` lists input columns carried along with each token.
    """
    words = lines.select(*keep, F.explode(split_tokens(F.col(column), mode)).alias("word"))
    return words.where(keep_token(F.col("word"), mode))


def word_counts(lines: DataFrame, mode: str = "alpha", column: str = "value") -> DataFrame:
    """Full ``word, count`` table, most frequent first, ties by word."""
    return _counts(lines, mode, column).orderBy(F.desc("count"), F.asc("word"))


def _counts(lines: DataFrame, mode: str, column: str = "value") -> DataFrame:
    return word_tokens(lines, mode, column, keep=()).groupBy("word").count()


def top_words(lines: DataFrame, mode: str = "alpha", k: int = 20, column: str = "value") -> DataFrame:
    """The ``k`` most frequent words under ``mode``; ties broken by word in code-point order."""
    return _counts(lines, mode, column).orderBy(F.desc("count"), F.asc("word")).limit(k)


def _tokens_by_mode(lines: DataFrame, modes: tuple[str, ...], column: str) -> DataFrame:
    """``mode, word`` for every token under each of ``modes``, from one scan of the lines."""
    def kept(mode: str):
        words = F.filter(split_tokens(F.col(column), mode), lambda word: keep_token(word, mode))
        return F.transform(words, lambda word: F.struct(F.lit(mode).alias("mode"), word.alias("word")))

    return lines.select(F.explode(F.concat(*map(kept, modes))).alias("t")).select("t.*")


def word_counts_by_mode(
    lines: DataFrame, modes: tuple[str, ...] = ("loose", "alpha"), column: str = "value"
) -> DataFrame:
    """``mode, word, count``: the full frequency table under each tokenization."""
    return _tokens_by_mode(lines, modes, column).groupBy("mode", "word").count()


def vocabulary_size(lines: DataFrame, modes: tuple[str, ...] = ("loose", "alpha"), column: str = "value") -> DataFrame:
    """``mode, unique_words``: distinct words left after filtering, one row per mode, also without any word."""
    sizes = [
        word_tokens(lines, mode, column, keep=()).agg(F.count_distinct("word").alias("unique_words"))
        .select(F.lit(mode).alias("mode"), "unique_words")
        for mode in modes
    ]
    return reduce(DataFrame.unionByName, sizes)


def note_word_weights(lines: DataFrame, file: str = "file_name", column: str = "value") -> DataFrame:
    """``file_name, word, count, num_files, tf_idf``: what each file is about, by its loose words.

    ``tf_idf`` is the word's count in the file times the logarithm of all files
    over those that hold the word.  The counts are checkpointed, since both the
    files per word and the result come from them.
    """
    counts = reliable_checkpoint(word_tokens(lines, "loose", column, keep=(file,)).groupBy(file, "word").count())
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("num_files"))
    n_files = lines.select(F.count_distinct(file)).scalar()
    return counts.join(files, "word").select(
        file, "word", "count", "num_files", (F.col("count") * F.log(n_files / F.col("num_files"))).alias("tf_idf")
    )


# Alpha-mode top words written as SQL over a named view of the lines.  The
# patterns travel as named parameters so the regex text reaches Spark unchanged.
TOP_WORDS_SQL_TEXT = """
SELECT word, count(*) AS count
FROM (SELECT explode(split(lower(value), :split_pattern)) AS word FROM {lines})
WHERE word RLIKE :word_pattern
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT {k}
"""


def top_words_sql(spark: SparkSession, lines: DataFrame, k: int = 20) -> DataFrame:
    """Alpha-mode top ``k`` words through the SQL surface; equal to ``top_words(lines, 'alpha', k)``."""
    query = TOP_WORDS_SQL_TEXT.replace("{k}", str(int(k)))
    return spark.sql(
        query,
        args={"split_pattern": ASCII_SPACE, "word_pattern": ALPHA_WORD},
        lines=lines.select("value"),
    )


def word_count_report(spark: SparkSession, lines: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` words of the loose, alpha and sql variants side by side: variant, rank, word, count."""
    variants = {
        "loose": top_words(lines, "loose", k),
        "alpha": top_words(lines, "alpha", k),
        "sql": top_words_sql(spark, lines, k),
    }
    # Each input already holds at most k rows, so the rank window is tiny.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    ranked = [
        df.select(F.lit(name).alias("variant"), rank.alias("rank"), "word", "count")
        for name, df in variants.items()
    ]
    return reduce(DataFrame.unionByName, ranked)


# Reference SQL (DuckDB).  The regex classes are the ones above; RE2 reads them the same way.
def _duck_tokens(mode: str) -> str:
    if mode == "loose":
        return (f"SELECT line_id, word FROM (SELECT line_id, unnest(regexp_split_to_array(lower(value), "
                f"'{UNICODE_SPACE}')) AS word FROM text_lines) WHERE length(word) >= 4")
    if mode == "alpha":
        return (f"SELECT line_id, word FROM (SELECT line_id, unnest(regexp_split_to_array(lower(value), "
                f"'{ASCII_SPACE}')) AS word FROM text_lines) WHERE regexp_full_match(word, '[a-z]{{4,}}')")
    return "SELECT line_id, unnest(string_split(value, ' ')) AS word FROM text_lines"


WORD_TOKENS_LOOSE_SQL = _duck_tokens("loose")
WORD_TOKENS_ALPHA_SQL = _duck_tokens("alpha")
WORD_TOKENS_RAW_SQL = _duck_tokens("raw")
WORD_COUNTS_SQL = (f"SELECT word, count(*) AS count FROM ({WORD_TOKENS_ALPHA_SQL}) "
                   "GROUP BY word ORDER BY count DESC, word")
TOP_WORDS_LOOSE_SQL = (f"SELECT word, count(*) AS count FROM ({WORD_TOKENS_LOOSE_SQL}) "
                       "GROUP BY word ORDER BY count DESC, word LIMIT 20")
TOP_WORDS_ALPHA_SQL = WORD_COUNTS_SQL + " LIMIT 20"
WORD_COUNTS_BY_MODE_SQL = " UNION ALL ".join(
    f"SELECT '{mode}' AS mode, word, count(*) AS count FROM ({_duck_tokens(mode)}) GROUP BY word"
    for mode in ("loose", "alpha")
)
VOCABULARY_SIZE_SQL = (f"SELECT 'loose' AS mode, count(DISTINCT word) AS unique_words FROM ({WORD_TOKENS_LOOSE_SQL}) "
                       f"UNION ALL SELECT 'alpha', count(DISTINCT word) FROM ({WORD_TOKENS_ALPHA_SQL})")
WORD_COUNT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{variant}' AS variant, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, "
    f"word, count FROM ({sql})"
    for variant, sql in (("loose", TOP_WORDS_LOOSE_SQL), ("alpha", TOP_WORDS_ALPHA_SQL), ("sql", TOP_WORDS_ALPHA_SQL))
)
NOTE_WORD_WEIGHTS_SQL = f"""WITH w AS (SELECT file_name, word, count(*) AS count
      FROM text_lines JOIN ({WORD_TOKENS_LOOSE_SQL}) USING (line_id) GROUP BY ALL)
SELECT file_name, word, count, count(*) OVER (PARTITION BY word) AS num_files,
       count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS tf_idf FROM w"""
