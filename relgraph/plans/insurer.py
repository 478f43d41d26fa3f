"""Health-insurer workload: member deliveries and hospital stays.

Members are delivered more than once; the latest delivery per member number is
current. The planted label: a member has a stay whose diagnosis letter is a..d
and which is dated before the member's birth. Features are gender, age and the
26 counts of stay diagnosis letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.dates import floor_days
from relgraph.functions.encoders import (fit_max_abs, fit_standard, fit_vocabulary, max_abs,
                                         not_test, rank_code, standard)
from relgraph.functions.text import code_letter, letter_indicator, trim_ws
from relgraph.operators.aggregates import letter_count_array, letter_counts, zero_counts
from relgraph.operators.ids import exact_split, rank_values
from relgraph.sources.storage import materialize, new_path, write_parquet
from relgraph.sources.tables import Tables

AS_OF = "2022-01-01 00:00:00"
SEED = 42
STAY_EARLY_LETTER = "d"  # stay letters a..d count for the planted label
MEMBER_FIELDS = ("gender", "birth_date", "death_date", "updated_at")


def current_members(members: DataFrame) -> DataFrame:
    """One row per kvnr: the values of its latest delivery, and the number of deliveries.

    ``max_by`` is combined map-side, so a member delivered many times is merged
    without gathering its rows in one place.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in MEMBER_FIELDS]), F.col("updated_at"))
    per = members.groupBy("kvnr").agg(latest.alias("_r"),
                                      F.count_distinct("updated_at").alias("versions"))
    return per.select("kvnr", *[F.col("_r")[c].alias(c) for c in MEMBER_FIELDS], "versions")


def member_split(current: DataFrame, seed: int = SEED) -> DataFrame:
    """kvnr, mode and a dense shuffled position ``id``."""
    return exact_split(current.select("kvnr"), "kvnr", seed=seed, rank_col="id")


def split_members(members: DataFrame, seed: int = SEED) -> DataFrame:
    """Current members with their split and position, written once and read back, so the
    encoders fitted on them and the jobs that use them share one numbering pass."""
    cur = current_members(members)
    return materialize(cur.join(member_split(cur, seed), on="kvnr", how="inner"), "split_members")


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def stays_of_members(stays: DataFrame, members: DataFrame) -> DataFrame:
    """Stays of known members with letter, stay days and the planted flag."""
    out = stays.join(members.select("kvnr", "birth_date"), on="kvnr", how="inner")
    return (out.withColumn("letter", code_letter(F.col("icd")))
            .withColumn("stay_days", floor_days(F.col("birth_date"), F.col("admitted_at")))
            .withColumn("flag", F.coalesce((F.col("letter") <= F.lit(STAY_EARLY_LETTER))
                                           & (F.col("stay_days") < 0), F.lit(False))))


def member_features(t: Tables, as_of: str = AS_OF, seed: int = SEED) -> DataFrame:
    """kvnr, id, mode, gender_encoded, age, counts, label, features (28 wide)."""
    base = split_members(t.members, seed)
    gender = F.lower(trim_ws(F.col("gender")))
    vocab = fit_vocabulary(base.where(not_test(F.col("mode"))).select(gender.alias("g")), "g")
    raw_age = floor_days(F.col("birth_date"), F.least(F.col("death_date"), _ts(as_of)))
    mean, sd = fit_standard(base.select(raw_age.alias("a")), "a")
    stays = stays_of_members(t.hospital_stays, base)
    per = stays.groupBy("kvnr").agg(*letter_counts(F.col("letter")), F.max("flag").alias("_flag"))
    per = per.select("kvnr", letter_count_array().alias("counts"), "_flag")
    out = (base.select("kvnr", "id", "mode", rank_code(gender, vocab, null_rank=False).alias("gender_encoded"),
                       standard(raw_age, mean, sd).alias("age"))
           .join(per, on="kvnr", how="left")
           .withColumn("counts", F.coalesce(F.col("counts"), zero_counts()))
           .withColumn("label", F.coalesce(F.col("_flag"), F.lit(False)))
           .withColumn("features", F.concat(F.array(F.col("gender_encoded").cast("double"), F.col("age")),
                                            F.col("counts").cast("array<double>"))))
    return out.select("kvnr", "id", "mode", "gender_encoded", "age", "counts", "label", "features")


def enriched_stays(t: Tables, seed: int = SEED) -> DataFrame:
    """Every stay row with its member's birth date and split (null for unknown members)."""
    members = split_members(t.members, seed).select("kvnr", "birth_date", "mode")
    return t.hospital_stays.join(members, on="kvnr", how="left")


def stay_day_scale(enriched: DataFrame) -> float:
    """Largest |stay days| over stays outside the test split (unknown split included)."""
    days = enriched.select(floor_days(F.col("birth_date"), F.col("admitted_at")).alias("days"), "mode")
    return fit_max_abs(days, "days", not_test(F.col("mode")))


# ---------------------------------------------------------------- registered jobs

def member_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per member number; written to a new snapshot folder."""
    cur = current_members(Tables(spark, data_dir).members)
    path = write_parquet(cur, new_path(spark, "member_snapshot"))
    return spark.read.parquet(path)


MEMBER_CURRENT_SNAPSHOT_SQL = """
SELECT kvnr, gender, birth_date, death_date, updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY kvnr ORDER BY updated_at DESC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY kvnr) AS versions
  FROM members) WHERE rn = 1
"""


def age_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each member's age in days at ``as_of``, or at death if earlier."""
    cur = current_members(Tables(spark, data_dir).members)
    return cur.select("kvnr", floor_days(F.col("birth_date"),
                                         F.least(F.col("death_date"), _ts(as_of))).alias("days"))


AGE_AS_OF_SQL = f"""
WITH cur AS ({MEMBER_CURRENT_SNAPSHOT_SQL})
SELECT kvnr, CAST(floor((epoch_us(least(coalesce(death_date, TIMESTAMP '2022-01-01 00:00:00'),
                                          TIMESTAMP '2022-01-01 00:00:00')) - epoch_us(birth_date))
                        / 86400000000.0) AS BIGINT) AS days
FROM cur
"""


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member numbers on more than one row, with row and distinct-record counts."""
    m = Tables(spark, data_dir).members
    record = F.struct(*[F.col(c) for c in m.columns])
    return (m.groupBy("kvnr").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct(record).alias("distinct_records"))
            .where(F.col("rows") > 1))


UNIQUE_KEY_CHECK_SQL = """
WITH r AS (SELECT kvnr, count(*) AS rows FROM members GROUP BY kvnr),
d AS (SELECT kvnr, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM members) GROUP BY kvnr)
SELECT r.kvnr, r.rows, d.distinct_records FROM r JOIN d ON r.kvnr = d.kvnr WHERE r.rows > 1
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct department value with its rank among sorted distinct values (null last)."""
    return rank_values(Tables(spark, data_dir).hospital_stays, "department")


LABEL_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT department FROM hospital_stays),
r AS (SELECT department, row_number() OVER (ORDER BY department) - 1 AS code FROM v WHERE department IS NOT NULL)
SELECT v.department, CAST(coalesce(r.code, (SELECT count(*) FROM r)) AS BIGINT) AS code
FROM v LEFT JOIN r ON v.department = r.department
"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay row with its member's birth date and split (left join on kvnr)."""
    return enriched_stays(Tables(spark, data_dir)).select("kvnr", "icd", "admitted_at", "birth_date", "mode")


MEMBER_SPLIT_SQL = f"""
WITH cur AS ({MEMBER_CURRENT_SNAPSHOT_SQL}),
ranked AS (
  SELECT kvnr, birth_date, death_date, gender,
         row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(':', '42', 'split', kvnr)), 1, 13))::BIGINT) * 2048, kvnr) - 1 AS r,
         count(*) OVER () AS n
  FROM cur)
SELECT kvnr, birth_date, death_date, gender,
       CASE WHEN r < floor(n * 6 / 10) THEN 'train'
            WHEN r < floor(n * 8 / 10) THEN 'validate' ELSE 'test' END AS mode
FROM ranked
"""

ENRICH_EVENTS_SQL = f"""
WITH m AS ({MEMBER_SPLIT_SQL})
SELECT s.kvnr, s.icd, s.admitted_at, m.birth_date, m.mode
FROM hospital_stays s LEFT JOIN m ON s.kvnr = m.kvnr
"""


def max_abs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay days from birth to admission divided by the largest |days| outside test."""
    enriched = enriched_stays(Tables(spark, data_dir))
    m = stay_day_scale(enriched)
    days = floor_days(F.col("birth_date"), F.col("admitted_at"))
    return enriched.select("kvnr", "admitted_at", "mode", days.alias("days"), max_abs(days, m).alias("scaled"))


MAX_ABS_SCALE_SQL = f"""
WITH m AS ({MEMBER_SPLIT_SQL}),
e AS (SELECT s.kvnr, s.admitted_at, m.mode,
             CAST(floor((epoch_us(s.admitted_at) - epoch_us(m.birth_date)) / 86400000000.0) AS BIGINT) AS days
      FROM hospital_stays s LEFT JOIN m ON s.kvnr = m.kvnr),
sc AS (SELECT max(abs(days)) AS mx FROM e WHERE mode IS DISTINCT FROM 'test')
SELECT kvnr, admitted_at, mode, days,
       CASE WHEN coalesce(sc.mx, 0) = 0 THEN CAST(days AS DOUBLE) ELSE days / sc.mx END AS scaled
FROM e CROSS JOIN sc
"""


def letter_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's diagnosis letter as a 26-wide indicator vector."""
    stays = Tables(spark, data_dir).hospital_stays
    return stays.select("kvnr", "icd", letter_indicator(code_letter(F.col("icd"))).alias("vec"))


LETTER_ONE_HOT_SQL = """
WITH s AS (SELECT kvnr, icd,
                  CASE WHEN regexp_replace(icd, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                       ELSE lower(substring(regexp_replace(icd, '^\\s+|\\s+$', '', 'g'), 1, 1)) END AS letter
           FROM hospital_stays)
SELECT kvnr, icd,
       list_transform(range(26), lambda i: CASE WHEN length(letter) = 1
                                           AND instr('abcdefghijklmnopqrstuvwxyz', letter) - 1 = i
                                           THEN 1.0 ELSE 0.0 END) AS vec
FROM s
"""


def bag_of_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, its stays counted by diagnosis letter a..z (zeros without stays)."""
    t = Tables(spark, data_dir)
    members = t.members.select("kvnr").distinct()
    per = (t.hospital_stays.select("kvnr", code_letter(F.col("icd")).alias("letter"))
           .groupBy("kvnr").agg(*letter_counts(F.col("letter")))
           .select("kvnr", letter_count_array().alias("counts")))
    out = members.join(per, on="kvnr", how="left")
    return out.select("kvnr", F.coalesce(F.col("counts"), zero_counts()).alias("counts"))


BAG_OF_CODES_SQL = """
WITH s AS (SELECT kvnr,
                  CASE WHEN regexp_replace(icd, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                       ELSE lower(substring(regexp_replace(icd, '^\\s+|\\s+$', '', 'g'), 1, 1)) END AS letter
           FROM hospital_stays),
c AS (SELECT kvnr, letter, count(*) AS n FROM s GROUP BY kvnr, letter),
m AS (SELECT DISTINCT kvnr FROM members),
g AS (SELECT m.kvnr, i, coalesce(c.n, 0) AS n
      FROM m CROSS JOIN range(26) r(i)
      LEFT JOIN c ON c.kvnr = m.kvnr AND c.letter = chr(CAST(97 + i AS INTEGER)))
SELECT kvnr, list(CAST(n AS BIGINT) ORDER BY i) AS counts FROM g GROUP BY kvnr
"""


def insurer_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's 28-wide feature vector and planted label; written as Parquet."""
    out = member_features(Tables(spark, data_dir)).drop("id")
    path = write_parquet(out, new_path(spark, "insurer_member_features"))
    return spark.read.parquet(path)


def feature_columns(features: DataFrame, width: int = 28) -> DataFrame:
    return features.select("kvnr", *[F.col("features")[i].alias(f"feature_{i}") for i in range(width)],
                           "label", "mode")


def features_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member feature vector spread into feature_0..feature_27, with label and split."""
    return feature_columns(member_features(Tables(spark, data_dir)))


# Each current member's split, encoded gender, standardised age, stay-letter counts, label and
# 28-wide feature vector.
INSURER_MEMBER_FEATURES_SQL = f"""
WITH m AS ({MEMBER_SPLIT_SQL}),
gv AS (SELECT DISTINCT lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS v FROM m
       WHERE mode <> 'test' AND gender IS NOT NULL),
gr AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM gv),
a AS (SELECT m.kvnr, m.mode, m.birth_date, gr.code AS gender_encoded,
             CAST(floor((epoch_us(least(coalesce(m.death_date, TIMESTAMP '{AS_OF}'), TIMESTAMP '{AS_OF}'))
                         - epoch_us(m.birth_date)) / 86400000000.0) AS BIGINT) AS raw_age
      FROM m LEFT JOIN gr ON lower(regexp_replace(m.gender, '^\\s+|\\s+$', '', 'g')) = gr.v),
st AS (SELECT avg(raw_age) AS mu, coalesce(nullif(stddev_pop(raw_age), 0), 1) AS sd FROM a),
s AS (SELECT s.kvnr,
             CASE WHEN regexp_replace(s.icd, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                  ELSE lower(substring(regexp_replace(s.icd, '^\\s+|\\s+$', '', 'g'), 1, 1)) END AS letter,
             CAST(floor((epoch_us(s.admitted_at) - epoch_us(a.birth_date)) / 86400000000.0) AS BIGINT) AS days
      FROM hospital_stays s JOIN a ON s.kvnr = a.kvnr),
c AS (SELECT kvnr, letter, count(*) AS n FROM s GROUP BY kvnr, letter),
lab AS (SELECT kvnr, bool_or(coalesce(letter <= '{STAY_EARLY_LETTER}' AND days < 0, false)) AS label
        FROM s GROUP BY kvnr),
cnt AS (SELECT a.kvnr, list(CAST(coalesce(c.n, 0) AS BIGINT) ORDER BY i) AS counts
        FROM a CROSS JOIN range(26) r(i)
        LEFT JOIN c ON c.kvnr = a.kvnr AND c.letter = chr(CAST(97 + i AS INTEGER))
        GROUP BY a.kvnr)
SELECT a.kvnr, a.mode, a.gender_encoded, (a.raw_age - st.mu) / st.sd AS age, cnt.counts,
       coalesce(lab.label, false) AS label,
       list_concat([CAST(a.gender_encoded AS DOUBLE), (a.raw_age - st.mu) / st.sd],
                   list_transform(cnt.counts, lambda x: CAST(x AS DOUBLE))) AS features
FROM a CROSS JOIN st JOIN cnt ON cnt.kvnr = a.kvnr LEFT JOIN lab ON lab.kvnr = a.kvnr
"""

# The member feature vector spread into feature_0..feature_27, with label and split.
FEATURES_TO_COLUMNS_SQL = ("SELECT kvnr, "
                           + ", ".join(f"features[{i + 1}] AS feature_{i}" for i in range(28))
                           + f", label, mode FROM ({INSURER_MEMBER_FEATURES_SQL})")
