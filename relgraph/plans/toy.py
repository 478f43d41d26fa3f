"""Toy clinical workload: persons with diagnosis and drug events.

The planted task: a person is positive when they have a diagnosis with an early
code letter (a..k) dated before their birth and a drug with an early letter dated
at least a day after it. These jobs split the persons, encode their features,
flag events, build event node rows and write history texts for a text model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.functions.dates import floor_days
from relgraph.functions.encoders import (fit_max_abs, fit_standard, fit_vocabulary, max_abs,
                                         not_test, rank_code, standard)
from relgraph.functions.text import code_letter, first_char, letter_index, letter_indicator, trim_ws
from relgraph.functions.tokenize import byte_token_ids
from relgraph.operators.aggregates import ordered_concat
from relgraph.operators.ids import exact_split
from relgraph.sources.storage import materialize, new_path, write_parquet
from relgraph.sources.tables import Tables

AS_OF = "2023-01-01 00:00:00"
SEED = 42
EARLY_LETTER = "k"  # diagnosis and drug letters a..k count for the planted label
EVENT_TYPES = ("diagnosis", "drug")
LETTER_WIDTH = 27   # 26 indicators for a..z plus one slot for any other character


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _events(t: Tables) -> DataFrame:
    """Diagnoses and drugs as one table: event_type, pid, code, event_date."""
    dia = t.diagnoses.select(F.lit("diagnosis").alias("event_type"), "pid",
                             F.col("diagnosis_code").alias("code"),
                             F.col("diagnosis_date").alias("event_date"))
    dru = t.drugs.select(F.lit("drug").alias("event_type"), "pid",
                         F.col("drug_code").alias("code"), F.col("drug_date").alias("event_date"))
    return dia.unionByName(dru)


def event_flag(event_type: Column, letter: Column, days: Column) -> Column:
    """Diagnosis: early letter before birth. Drug: early letter a day or more after birth."""
    early = letter <= F.lit(EARLY_LETTER)
    timing = F.when(event_type == "diagnosis", days < 0).otherwise(days > 0)
    return F.coalesce(early & timing, F.lit(False))


def flagged_events(persons: DataFrame, events: DataFrame) -> DataFrame:
    """Each event row with its person's birthday, day offset, letter and flag.

    A left join: events of unknown persons stay, with null days and a false flag.
    """
    births = persons.select("pid", "birthday")
    out = events.join(births, on="pid", how="left")
    days = floor_days(F.col("birthday"), F.col("event_date"))
    letter = code_letter(F.col("code"))
    return (out.withColumn("days", days).withColumn("letter", letter)
            .withColumn("flag", event_flag(F.col("event_type"), F.col("letter"), F.col("days"))))


def person_split(persons: DataFrame, seed: int = SEED) -> DataFrame:
    """pid, mode and node id (the shuffled position, dense 0..n-1)."""
    return exact_split(persons.select("pid"), "pid", seed=seed, rank_col="id")


def person_nodes(t: Tables, as_of: str = AS_OF, seed: int = SEED) -> DataFrame:
    """One row per person: id, pid, mode, gender_encoded, age, label_i, label_a, label, features."""
    persons = t.persons
    split = person_split(persons, seed)
    gender = F.lower(trim_ws(F.col("gender")))
    vocab = fit_vocabulary(persons.select(gender.alias("g")), "g")
    raw_age = floor_days(F.col("birthday"), _ts(as_of))
    ages = persons.select(raw_age.alias("a"))
    mean, sd = fit_standard(ages, "a")
    base = persons.select("pid", rank_code(gender, vocab).alias("gender_encoded"),
                          standard(raw_age, mean, sd).alias("age"))
    flags = flagged_events(persons, _events(t))
    per_person = (flags.groupBy("pid").agg(
        F.max(F.when(F.col("event_type") == "diagnosis", F.col("flag"))).alias("label_i"),
        F.max(F.when(F.col("event_type") == "drug", F.col("flag"))).alias("label_a")))
    out = (base.join(split, on="pid", how="inner")
           .join(per_person, on="pid", how="left")
           .withColumn("label", F.coalesce(F.col("label_i"), F.lit(False))
                       & F.coalesce(F.col("label_a"), F.lit(False)))
           .withColumn("features", F.array(F.col("gender_encoded").cast("double"), F.col("age"))))
    return out.select("id", "pid", "mode", "gender_encoded", "age", "label_i", "label_a",
                      "label", "features")


def letter_vector(letter: Column) -> Column:
    """Fixed-width letter code: indicators for a..z and a hashed value for any other
    character (zeros for a null letter). Equal letters get equal vectors."""
    other = F.when(letter.isNotNull() & (letter_index(letter) < 0),
                   (F.pmod(F.xxhash64(letter), F.lit(1_000_003)) + 1) / 1_000_003.0).otherwise(0.0)
    return F.concat(letter_indicator(letter), F.array(other))


def event_features() -> Column:
    """The feature vector of an event row from its ``letter`` and ``scaled_age``."""
    return F.concat(letter_vector(F.col("letter")), F.array(F.col("scaled_age")))


def with_ordered_letter(features: Column) -> Column:
    """Event features followed by 26 marks: whether the code's letter is a or later, b or later, and so on.
    Rules on ranges of letters are then learnt from far fewer persons."""
    x = features.cast("array<double>")
    place = F.array_position(F.slice(x, 1, 26), F.lit(1.0))
    return F.concat(x, F.transform(F.sequence(F.lit(1), F.lit(26)), lambda i: (place >= i).cast("double")))


def event_nodes(t: Tables, persons_table: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Every diagnosis and drug row as an event node row (repeats stay separate)."""
    nodes = persons_table if persons_table is not None else person_nodes(t, seed=seed)
    ev = flagged_events(t.persons, _events(t)).join(nodes.select("pid", "mode"), on="pid", how="left")
    scales = {}
    for et in EVENT_TYPES:
        scales[et] = fit_max_abs(ev.where(F.col("event_type") == et), "days", not_test(F.col("mode")))
    scaled = F.when(F.col("event_type") == "diagnosis", max_abs(F.col("days"), scales["diagnosis"])) \
        .otherwise(max_abs(F.col("days"), scales["drug"]))
    ev = ev.withColumn("scaled_age", scaled)
    ev = ev.withColumn("features", event_features())
    return ev.select("event_type", "pid", "code", "event_date", "mode", "days", "letter",
                     "scaled_age", "flag", "features")


# ---------------------------------------------------------------- registered jobs

def code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis code reduced to its lower-cased first character."""
    d = Tables(spark, data_dir).diagnoses
    return d.select("pid", F.col("diagnosis_code").alias("code"),
                    code_letter(F.col("diagnosis_code")).alias("letter"))


CODE_PREFIX_SQL = """
SELECT pid, diagnosis_code AS code,
       CASE WHEN regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
            ELSE lower(substring(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g'), 1, 1)) END AS letter
FROM diagnoses
"""


def age_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole days (floored) from the person's birth to each drug event."""
    t = Tables(spark, data_dir)
    out = t.drugs.join(t.persons.select("pid", "birthday"), on="pid", how="left")
    return out.select("pid", "drug_date", floor_days(F.col("birthday"), F.col("drug_date")).alias("days"))


AGE_AT_EVENT_SQL = """
SELECT d.pid, d.drug_date,
       CAST(floor((epoch_us(d.drug_date) - epoch_us(p.birthday)) / 86400000000.0) AS BIGINT) AS days
FROM drugs d LEFT JOIN persons p ON d.pid = p.pid
"""

# Shared SQL fragments: the seeded split as an order key (md5 digits), and whole-day floors.
SPLIT_SQL = """
WITH ranked AS (
  SELECT pid, row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'split', pid)), 1, 13))::BIGINT) * 2048, pid) - 1 AS r,
         count(*) OVER () AS n
  FROM persons)
SELECT pid, CASE WHEN r < floor(n * 6 / 10) THEN 'train'
                 WHEN r < floor(n * 8 / 10) THEN 'validate' ELSE 'test' END AS mode, r AS id
FROM ranked
"""


def exact_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person in train, validate or test with exact 60/20/20 sizes from a seeded shuffle."""
    return person_split(Tables(spark, data_dir).persons).select("pid", "mode")


EXACT_RANDOM_SPLIT_SQL = f"SELECT pid, mode FROM ({SPLIT_SQL})"


def toy_person_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, labelled person table with encoded gender and standardised age.

    Also writes the person table, the train and test node-id tables and the label counts.
    """
    t = Tables(spark, data_dir)
    nodes = person_nodes(t)
    path = write_parquet(nodes, new_path(spark, "toy_person_nodes"))
    stored = spark.read.parquet(path)
    for split in ("train", "test"):
        write_parquet(stored.where(F.col("mode") == split).select(F.col("id").alias("ids")),
                      new_path(spark, f"toy_{split}_ids"))
    write_parquet(stored.groupBy("label").count(), new_path(spark, "toy_label_counts"))
    return stored.drop("id")


TOY_PERSON_NODES_SQL = f"""
WITH split AS ({SPLIT_SQL}),
g AS (SELECT pid, lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS g,
             CAST(floor((epoch_us(TIMESTAMP '2023-01-01 00:00:00') - epoch_us(birthday)) / 86400000000.0) AS BIGINT) AS raw_age
      FROM persons),
voc AS (SELECT g, row_number() OVER (ORDER BY g) - 1 AS code FROM (SELECT DISTINCT g FROM g WHERE g IS NOT NULL)),
stats AS (SELECT avg(raw_age) AS m, coalesce(nullif(stddev_pop(raw_age), 0), 1) AS s FROM g),
ev AS (
  SELECT 'diagnosis' AS t, pid, diagnosis_code AS code, diagnosis_date AS d FROM diagnoses
  UNION ALL SELECT 'drug', pid, drug_code, drug_date FROM drugs),
fl AS (
  SELECT ev.t, ev.pid,
         coalesce(CASE WHEN regexp_replace(code, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                       ELSE lower(substring(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), 1, 1)) END <= 'k'
                  AND CASE WHEN ev.t = 'diagnosis' THEN floor((epoch_us(d) - epoch_us(p.birthday)) / 86400000000.0) < 0
                           ELSE floor((epoch_us(d) - epoch_us(p.birthday)) / 86400000000.0) > 0 END, false) AS flag
  FROM ev JOIN persons p ON ev.pid = p.pid),
per AS (SELECT pid, bool_or(flag) FILTER (WHERE t = 'diagnosis') AS label_i,
               bool_or(flag) FILTER (WHERE t = 'drug') AS label_a FROM fl GROUP BY pid)
SELECT g.pid, split.mode,
       CAST(CASE WHEN g.g IS NULL THEN (SELECT count(*) FROM voc) ELSE voc.code END AS BIGINT) AS gender_encoded,
       (g.raw_age - stats.m) / stats.s AS age, per.label_i, per.label_a,
       coalesce(per.label_i, false) AND coalesce(per.label_a, false) AS label,
       [CAST(CASE WHEN g.g IS NULL THEN (SELECT count(*) FROM voc) ELSE voc.code END AS DOUBLE),
        (g.raw_age - stats.m) / stats.s] AS features
FROM g JOIN split ON g.pid = split.pid LEFT JOIN voc ON g.g = voc.g
LEFT JOIN per ON g.pid = per.pid CROSS JOIN stats
"""


def toy_event_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis and drug occurrence as an event node row; writes one table per type."""
    t = Tables(spark, data_dir)
    # Sorted for the write before each row gets its vector, which takes most of a row's memory.
    ev = event_nodes(t).drop("features").sortWithinPartitions("event_type").withColumn("features", event_features())
    path = write_parquet(ev, new_path(spark, "toy_event_nodes"), partition_by=["event_type"])
    return spark.read.parquet(path).select("event_type", "pid", "code", "event_date", "mode", "days",
                                           "letter", "scaled_age", "flag", "features")


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis, drug and hospital stay flagged by the planted rule."""
    from relgraph.plans.insurer import current_members, STAY_EARLY_LETTER
    t = Tables(spark, data_dir)
    toy = flagged_events(t.persons, _events(t)).select(
        "event_type", F.col("pid").alias("entity"), "code", F.col("event_date").alias("event_time"),
        "days", "letter", "flag")
    births = current_members(t.members).select("kvnr", "birth_date")
    stays = t.hospital_stays.select("kvnr", "icd", "admitted_at").join(births, on="kvnr", how="left")
    letter = code_letter(F.col("icd"))
    days = floor_days(F.col("birth_date"), F.col("admitted_at"))
    stays = stays.select(F.lit("stay").alias("event_type"), F.col("kvnr").alias("entity"),
                         F.col("icd").alias("code"), F.col("admitted_at").alias("event_time"),
                         days.alias("days"), letter.alias("letter"),
                         F.coalesce((letter <= F.lit(STAY_EARLY_LETTER)) & (days < 0), F.lit(False)).alias("flag"))
    return toy.unionByName(stays)


def conjunctive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A person is positive with a flagged diagnosis and also a flagged drug event."""
    t = Tables(spark, data_dir)
    fl = flagged_events(t.persons, _events(t))
    per = fl.groupBy("pid").agg(
        F.max(F.when(F.col("event_type") == "diagnosis", F.col("flag"))).alias("has_diagnosis_flag"),
        F.max(F.when(F.col("event_type") == "drug", F.col("flag"))).alias("has_drug_flag"))
    out = t.persons.select("pid").join(per, on="pid", how="left")
    return out.withColumn("label", F.coalesce(F.col("has_diagnosis_flag"), F.lit(False))
                          & F.coalesce(F.col("has_drug_flag"), F.lit(False)))


CONJUNCTIVE_LABEL_SQL = """
WITH ev AS (
  SELECT 'diagnosis' AS t, pid, diagnosis_code AS code, diagnosis_date AS d FROM diagnoses
  UNION ALL SELECT 'drug', pid, drug_code, drug_date FROM drugs),
fl AS (
  SELECT ev.t, ev.pid,
         coalesce(CASE WHEN regexp_replace(code, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                       ELSE lower(substring(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), 1, 1)) END <= 'k'
                  AND CASE WHEN ev.t = 'diagnosis' THEN floor((epoch_us(d) - epoch_us(p.birthday)) / 86400000000.0) < 0
                           ELSE floor((epoch_us(d) - epoch_us(p.birthday)) / 86400000000.0) > 0 END, false) AS flag
  FROM ev JOIN persons p ON ev.pid = p.pid),
per AS (SELECT pid, bool_or(flag) FILTER (WHERE t = 'diagnosis') AS i,
               bool_or(flag) FILTER (WHERE t = 'drug') AS a FROM fl GROUP BY pid)
SELECT p.pid, per.i AS has_diagnosis_flag, per.a AS has_drug_flag,
       coalesce(per.i, false) AND coalesce(per.a, false) AS label
FROM persons p LEFT JOIN per ON p.pid = per.pid
"""


def sequence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A person is positive when an early-letter diagnosis strictly precedes an early-letter drug.

    Two grouped aggregates (earliest A, latest B) instead of pairing events.
    """
    t = Tables(spark, data_dir)
    ev = _events(t).withColumn("letter", code_letter(F.col("code")))
    early = F.col("letter") <= F.lit(EARLY_LETTER)
    per = ev.where(early).groupBy("pid").agg(
        F.min(F.when(F.col("event_type") == "diagnosis", F.col("event_date"))).alias("first_a"),
        F.max(F.when(F.col("event_type") == "drug", F.col("event_date"))).alias("last_b"))
    out = t.persons.select("pid").join(per, on="pid", how="left")
    return out.withColumn("label", F.coalesce(F.col("first_a") < F.col("last_b"), F.lit(False)))


SEQUENCE_LABEL_SQL = """
WITH ev AS (
  SELECT 'diagnosis' AS t, pid, diagnosis_code AS code, diagnosis_date AS d FROM diagnoses
  UNION ALL SELECT 'drug', pid, drug_code, drug_date FROM drugs),
e AS (SELECT t, pid, d FROM ev
      WHERE CASE WHEN regexp_replace(code, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                 ELSE lower(substring(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), 1, 1)) END <= 'k'),
per AS (SELECT pid, min(d) FILTER (WHERE t = 'diagnosis') AS first_a,
               max(d) FILTER (WHERE t = 'drug') AS last_b FROM e GROUP BY pid)
SELECT p.pid, per.first_a, per.last_b, coalesce(per.first_a < per.last_b, false) AS label
FROM persons p LEFT JOIN per ON p.pid = per.pid
"""


def code_documents_of(events: DataFrame) -> DataFrame:
    """Per pid: code letters joined by spaces in event order, and the row count."""
    return events.groupBy("pid").agg(
        ordered_concat([F.col("event_date"), F.col("code")], code_letter(F.col("code")), " ").alias("doc"),
        F.count(F.lit(1)).alias("n_events"))


def code_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's diagnosis letters as one space-separated string in event order."""
    d = Tables(spark, data_dir).diagnoses.select(
        "pid", F.col("diagnosis_code").alias("code"), F.col("diagnosis_date").alias("event_date"))
    return code_documents_of(d)


CODE_DOCUMENTS_SQL = """
SELECT pid,
       coalesce(string_agg(CASE WHEN regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                    ELSE lower(substring(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g'), 1, 1)) END, ' '
                  ORDER BY diagnosis_date ASC NULLS LAST, diagnosis_code ASC NULLS LAST), '') AS doc,
       count(*) AS n_events
FROM diagnoses GROUP BY pid
"""


def code_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """First character of each diagnosis code as stored, concatenated per person."""
    d = Tables(spark, data_dir).diagnoses
    return d.groupBy("pid").agg(ordered_concat(
        [F.col("diagnosis_date"), F.col("diagnosis_code")], first_char(F.col("diagnosis_code")), "")
        .alias("initials"))


CODE_INITIALS_SQL = """
SELECT pid, coalesce(string_agg(substring(diagnosis_code, 1, 1), ''
                 ORDER BY diagnosis_date ASC NULLS LAST, diagnosis_code ASC NULLS LAST), '') AS initials
FROM diagnoses GROUP BY pid
"""


def complete_entity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with both their diagnosis and drug letter strings; inner joins drop the rest."""
    t = Tables(spark, data_dir)
    dia = code_documents_of(t.diagnoses.select("pid", F.col("diagnosis_code").alias("code"),
                                               F.col("diagnosis_date").alias("event_date")))
    dru = code_documents_of(t.drugs.select("pid", F.col("drug_code").alias("code"),
                                           F.col("drug_date").alias("event_date")))
    return (t.persons.select("pid", "gender")
            .join(dia.select("pid", F.col("doc").alias("diagnosis_doc")), on="pid", how="inner")
            .join(dru.select("pid", F.col("doc").alias("drug_doc")), on="pid", how="inner"))


def history_token() -> Column:
    """An event's part of the history text: marker, code letter and age mark. It has at least one byte."""
    mark = (F.when(F.col("scaled_age").isNull(), "").when(F.col("scaled_age") < 0, "-")
            .when(F.col("scaled_age") >= 1, "1").otherwise("0"))
    marker = F.when(F.col("event_type") == "diagnosis", "$").otherwise("#")
    return F.concat(marker, F.coalesce(F.col("letter"), F.lit("")), mark)


def history_rows(nodes: DataFrame, events: DataFrame) -> DataFrame:
    """One history row per person with at least one diagnosis and one drug."""
    token = history_token()
    type_rank = F.when(F.col("event_type") == "diagnosis", 0).otherwise(1)
    keys = [type_rank, F.col("event_date"), F.col("code")]
    ev = events.join(nodes.select("pid"), on="pid", how="left_semi")
    per = ev.groupBy("pid").agg(
        F.count_if(F.col("event_type") == "diagnosis").alias("_nd"),
        F.count_if(F.col("event_type") == "drug").alias("_nr"),
        ordered_concat(keys, F.when(F.col("event_type") == "diagnosis", F.col("letter")), " ")
        .alias("diagnosis_codes"),
        ordered_concat(keys, F.when(F.col("event_type") == "drug", F.col("letter")), " ").alias("drug_codes"),
        ordered_concat(keys, token, " ").alias("history"))
    per = per.where((F.col("_nd") > 0) & (F.col("_nr") > 0))
    out = per.join(nodes.select("pid", "label", "mode"), on="pid", how="inner")
    return out.select("pid", F.when(F.col("label"), 1).otherwise(0).cast("long").alias("label"), "mode",
                      "diagnosis_codes", "drug_codes", "history")


def history_table(t: Tables) -> DataFrame:
    nodes = person_nodes(t)
    return history_rows(nodes, event_nodes(t, nodes))


def toy_history_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's events as one token string with label and split; written as Parquet."""
    out = history_table(Tables(spark, data_dir))
    path = write_parquet(out, new_path(spark, "toy_history_texts"))
    return spark.read.parquet(path)


def history_starts(nodes: DataFrame, events: DataFrame, n_bytes: int) -> DataFrame:
    """The histories of ``history_rows``, at least as far as their first ``n_bytes`` bytes: ``(pid, label, history)``.

    A token and the blank after it have two bytes or more, so that many bytes hold half as many tokens. Each task
    passes on only so many of a person's first events, and no task holds more of them.
    """
    ev = events.join(nodes.select("pid"), on="pid", how="left_semi")
    order = Window.partitionBy("pid").orderBy(F.col("event_type") != "diagnosis", F.col("event_date").asc_nulls_last(), F.col("code").asc_nulls_last())
    first = (ev.select("pid", "event_type", "event_date", "code", history_token().alias("token"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_bytes // 2 + 1))
    texts = first.groupBy("pid").agg(ordered_concat([F.col("place")], F.col("token"), " ").alias("history"))
    both = ev.groupBy("pid").agg(F.count_if(F.col("event_type") == "diagnosis").alias("_nd"), F.count_if(F.col("event_type") == "drug").alias("_nr"))
    kept = texts.join(both.where((F.col("_nd") > 0) & (F.col("_nr") > 0)).select("pid"), "pid").join(nodes.select("pid", "label"), "pid")
    return kept.select("pid", F.when(F.col("label"), 1).otherwise(0).cast("long").alias("label"), "history")


def tokenize_histories(spark: SparkSession, data_dir: str, length: int = 192) -> DataFrame:
    """History strings as byte-level token ids with an attention mask, of fixed length."""
    t = Tables(spark, data_dir)
    nodes = materialize(person_nodes(t), "history_persons")
    events = materialize(event_nodes(t, nodes), "history_events")
    ids, mask = byte_token_ids(F.col("history"), length)
    return history_starts(nodes, events, length - 1).select("pid", ids.alias("input_ids"), mask.alias("mask"), "label")


def split_filter_rows(rows: DataFrame, split: str) -> DataFrame:
    """Rows of one split, or with ``'not test'`` every row whose split is not test (null included)."""
    if split == "not test":
        return rows.where(not_test(F.col("mode")))
    return rows.where(F.col("mode") == F.lit(split))


def split_filter(spark: SparkSession, data_dir: str, split: str = "not test") -> DataFrame:
    """Diagnosis event rows outside the test split (rows of unknown split kept)."""
    t = Tables(spark, data_dir)
    split_tab = person_split(t.persons)
    rows = (t.diagnoses.select("pid", F.col("diagnosis_code").alias("code"),
                               F.col("diagnosis_date").alias("event_date"))
            .join(split_tab.select("pid", "mode"), on="pid", how="left"))
    return split_filter_rows(rows, split)


SPLIT_FILTER_SQL = f"""
WITH split AS ({SPLIT_SQL})
SELECT d.pid, d.diagnosis_code AS code, d.diagnosis_date AS event_date, split.mode
FROM diagnoses d LEFT JOIN split ON d.pid = split.pid
WHERE split.mode IS DISTINCT FROM 'test'
"""


def split_id_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node ids of train and test persons; writes train_ids and test_ids (column ids)."""
    split_tab = person_split(Tables(spark, data_dir).persons)
    out = split_tab.where(F.col("mode").isin("train", "test")).select(
        F.col("mode").alias("split"), F.col("id").alias("ids"), "pid")
    path = write_parquet(out, new_path(spark, "toy_split_ids"))
    stored = spark.read.parquet(path)
    for split in ("train", "test"):
        write_parquet(stored.where(F.col("split") == split).select("ids"), new_path(spark, f"{split}_ids"))
    return stored


SPLIT_ID_TABLES_SQL = f"""
WITH split AS ({SPLIT_SQL})
SELECT mode AS split, id AS ids, pid FROM split WHERE mode IN ('train', 'test')
"""


def first_positive_cases(spark: SparkSession, data_dir: str, k: int = 1, start: int = 0) -> DataFrame:
    """The first ``k`` positive test persons at or after node id ``start``, in id order."""
    nodes = person_nodes(Tables(spark, data_dir))
    return (nodes.where((F.col("mode") == "test") & F.col("label") & (F.col("id") >= start))
            .orderBy("id").limit(k).select("id", "pid"))


# Every diagnosis, drug and stay row with its day offset from birth, letter and planted flag.
EVENT_FLAGS_SQL = r"""
WITH cur AS (SELECT kvnr, birth_date FROM (
         SELECT kvnr, birth_date, row_number() OVER (PARTITION BY kvnr ORDER BY updated_at DESC) AS rn
         FROM members) WHERE rn = 1),
ev AS (
  SELECT 'diagnosis' AS event_type, d.pid AS entity, d.diagnosis_code AS code, d.diagnosis_date AS event_time,
         p.birthday AS birth FROM diagnoses d LEFT JOIN persons p ON d.pid = p.pid
  UNION ALL
  SELECT 'drug', r.pid, r.drug_code, r.drug_date, p.birthday FROM drugs r LEFT JOIN persons p ON r.pid = p.pid
  UNION ALL
  SELECT 'stay', s.kvnr, s.icd, s.admitted_at, c.birth_date FROM hospital_stays s LEFT JOIN cur c ON s.kvnr = c.kvnr
),
x AS (
  SELECT event_type, entity, code, event_time,
         CAST(floor((epoch_us(event_time) - epoch_us(birth)) / 86400000000.0) AS BIGINT) AS days,
         CASE WHEN regexp_replace(code, '^\s+|\s+$', '', 'g') = '' THEN NULL
              ELSE lower(substring(regexp_replace(code, '^\s+|\s+$', '', 'g'), 1, 1)) END AS letter
  FROM ev
)
SELECT event_type, entity, code, event_time, days, letter,
       coalesce(CASE event_type WHEN 'diagnosis' THEN letter <= 'k' AND days < 0
                                WHEN 'drug' THEN letter <= 'k' AND days > 0
                                ELSE letter <= 'd' AND days < 0 END, false) AS flag
FROM x
"""

# Persons with both a diagnosis and a drug letter string (inner joins).
COMPLETE_ENTITY_JOIN_SQL = r"""
WITH dd AS (
  SELECT pid, coalesce(string_agg(CASE WHEN regexp_replace(diagnosis_code, '^\s+|\s+$', '', 'g') = '' THEN NULL
                    ELSE lower(substring(regexp_replace(diagnosis_code, '^\s+|\s+$', '', 'g'), 1, 1)) END, ' '
                  ORDER BY diagnosis_date ASC NULLS LAST, diagnosis_code ASC NULLS LAST), '') AS diagnosis_doc
  FROM diagnoses GROUP BY pid),
rd AS (
  SELECT pid, coalesce(string_agg(CASE WHEN regexp_replace(drug_code, '^\s+|\s+$', '', 'g') = '' THEN NULL
                    ELSE lower(substring(regexp_replace(drug_code, '^\s+|\s+$', '', 'g'), 1, 1)) END, ' '
                  ORDER BY drug_date ASC NULLS LAST, drug_code ASC NULLS LAST), '') AS drug_doc
  FROM drugs GROUP BY pid)
SELECT p.pid, p.gender, dd.diagnosis_doc, rd.drug_doc
FROM persons p JOIN dd ON p.pid = dd.pid JOIN rd ON p.pid = rd.pid
"""
