"""Whole jobs over a folder of raw extracts.

Each public function takes a Spark session and the folder holding the raw
tables, composes the operators into one lazy plan and returns its result as a
DataFrame.  Jobs that store something (populations, clean tables, models,
exports) write under :func:`wardlight.plans.workspace.workspace` and return
the stored result.  Fitted artefacts (category encodings, topic model, forest)
are fitted once, stored, and loaded by every later job, so scoring never refits.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.codes import ENCODED_FIELDS, LAB_LABELS, VITAL_LABELS
from wardlight.operators import admissions as adm
from wardlight.operators import audit as adt
from wardlight.operators import cohort as coh
from wardlight.operators import daily as day
from wardlight.operators import evaluation as ev
from wardlight.operators import events as evt
from wardlight.operators import features as feat
from wardlight.operators import models as mdl
from wardlight.operators import notes as nts
from wardlight.operators import topics as tpc
from wardlight.operators import ward as wrd
from wardlight.operators.forest_grid import ForestNodes, grid_fold_aucs
from wardlight.operators.logistic import LogisticFit, LogisticModel
from wardlight.plans.workspace import workspace
from wardlight.sources.tables import ClinicalTables, path_exists, replace_rows, write_csv, write_table
from wardlight.streaming import vitals_daily as vstream
from wardlight.streaming.ward_status import USED_ROWS, WardStatus

STAY_KEYS = ["subject_id", "hadm_id", "icustay_id"]


class Pipeline:
    """The derived DataFrames of one extract folder, built lazily and shared within a job."""

    def __init__(self, spark: SparkSession, folder: str, tables: ClinicalTables | None = None):
        self.spark = spark
        self.folder = folder
        self.t = tables or ClinicalTables(spark, folder)
        self.ws = workspace(spark, folder)
        self._model_rows: tuple | None = None  # (what they were made with, the rows of each population)

    def path(self, *parts: str) -> str:
        return os.path.join(self.ws, *parts)

    # populations -----------------------------------------------------------------
    @cached_property
    def flags(self) -> DataFrame:
        return coh.exclusion_flags(self.t.admissions, self.t.icustays, self.t.patients)

    @cached_property
    def eligible(self) -> DataFrame:
        return coh.eligible_stays(self.flags)

    @cached_property
    def split(self) -> DataFrame:
        return coh.cohort_split(self.eligible)

    @cached_property
    def cohort(self) -> DataFrame:
        return coh.population(self.split, "cohort")

    @cached_property
    def hold_out(self) -> DataFrame:
        return coh.population(self.split, "hold_out")

    def stay_times(self, stays: DataFrame) -> DataFrame:
        return stays.select(*STAY_KEYS).join(self.t.icustays.select("icustay_id", "intime", "outtime"), "icustay_id") \
            .select(*STAY_KEYS, "intime", "outtime")

    # admission features ------------------------------------------------------------
    @cached_property
    def admissions_flagged(self) -> DataFrame:
        return adm.readmission_flags(self.t.admissions, self.t.patients)

    def features(self, stays: DataFrame) -> DataFrame:
        return adm.admission_features(self.admissions_flagged, self.t.patients, self.t.icustays, stays)

    @cached_property
    def eligible_features(self) -> DataFrame:
        return self.features(self.eligible)

    @cached_property
    def cohort_features(self) -> DataFrame:
        return self.features(self.cohort)

    # measurements ------------------------------------------------------------------
    @cached_property
    def clean_labs(self) -> DataFrame:
        return evt.lab_events_clean(self.t.labevents)

    @cached_property
    def dealt_labs(self) -> DataFrame:
        """Clean labs of known admissions, for wide tables."""
        return evt.lab_events_dealt(self.t.labevents)

    @cached_property
    def clean_vitals(self) -> DataFrame:
        return evt.vital_events_clean(self.t.chartevents)

    @cached_property
    def vital_rows(self) -> DataFrame:
        """Vital values with their copies, for maxima."""
        return evt.vital_values(self.t.chartevents)

    def snapshot(self, stays: DataFrame) -> DataFrame:
        sd = evt.snapshot_dates(self.t.icustays, self.t.patients)
        # A stay whose person is unknown has no snapshot time, but keeps its row.
        return stays.select(*STAY_KEYS).join(sd.select("icustay_id", "labdate"), "icustay_id", "left")

    def lab_snapshot(self, stays: DataFrame) -> DataFrame:
        return evt.lab_snapshot_wide(self.dealt_labs, self.snapshot(stays))

    def vital_snapshot(self, stays: DataFrame) -> DataFrame:
        return evt.vital_snapshot_wide(self.vital_rows, self.snapshot(stays))

    def scaled(self, stays: DataFrame) -> DataFrame:
        return feat.range_scaled(self.lab_snapshot(stays), self.vital_snapshot(stays))

    # notes -------------------------------------------------------------------------
    @cached_property
    def notes(self) -> DataFrame:
        return nts.echo_ecg_notes(self.t.noteevents)

    @cached_property
    def corpus(self) -> DataFrame:
        return nts.note_corpus(self.notes, self.t.icustays)

    @cached_property
    def corpus_tokens(self) -> DataFrame:
        return nts.note_tokens(self.corpus)

    def stored_tokens(self) -> DataFrame:
        """The tokens of the corpus as a stored table, since fitting topics reads them several times."""
        return write_table(nts.note_tokens(spread(self.corpus, "hadm_id")), self.path("tables", "corpus_tokens"))

    def notes_snapshot(self, stays: DataFrame) -> DataFrame:
        return nts.notes_snapshot(self.notes, self.snapshot(stays))

    # fitted artefacts ----------------------------------------------------------------
    def topic_model(self, path: str | None = None, refit: bool = False) -> PipelineModel:
        path = path or self.path("models", "topics")
        if path_exists(self.spark, path) and not refit:
            return PipelineModel.load(path)
        model = tpc.fit_topic_model(self.stored_tokens())
        tpc.save_model(model, path, overwrite=refit)
        return model

    def topics(self, model: PipelineModel, documents: DataFrame, keys: list[str],
               text_col: str = "echo_ecg") -> DataFrame:
        toks = spread(documents, *keys).select(*keys, nts.tokens(F.col(text_col)).alias("tokens"))
        return tpc.dominant_topics(model, toks, keys)

    def encodings(self, path: str | None = None, refit: bool = False) -> list[tuple[int, str, str]]:
        path = path or self.path("models", "encodings")
        if path_exists(self.spark, path) and not refit:
            return [(int(r["i"]), r["field"], r["category"]) for r in self.spark.read.parquet(path).collect()]
        cats = feat.learn_categories(self.cohort_features)
        store_encodings(self.spark, cats, path)
        return cats

    def model_rows(self, cats, topic_model: PipelineModel) -> dict[str, DataFrame]:
        """Stored model rows of ``cohort`` and ``hold_out``, made in one pass over the events of all eligible stays.

        A job that trains and scores several models on the same encodings and topics makes them once.
        """
        made_with = (cats, topic_model.uid)
        if self._model_rows is None or self._model_rows[0] != made_with:
            self._model_rows = (made_with, self._store_model_rows(cats, topic_model))
        return self._model_rows[1]

    def _store_model_rows(self, cats, topic_model: PipelineModel) -> dict[str, DataFrame]:
        topics = self.topics(topic_model, self.notes_snapshot(self.eligible), ["subject_id", "hadm_id"])
        rows = feat.model_table(self.eligible_features, self.scaled(self.eligible), topics, cats)
        named = rows.join(self.split.select("icustay_id", "population"), "icustay_id")
        table = write_table(named.select(*rows.columns, "population"), self.path("tables", "model_rows"), ["population"])
        return {name: table.filter(F.col("population") == name).drop("population") for name in ("cohort", "hold_out")}


def spread(documents: DataFrame, *keys: str) -> DataFrame:
    """Documents dealt to all cores.  Their text packs so well that Spark would leave them to a task or two."""
    return documents.repartition(documents.sparkSession.sparkContext.defaultParallelism, *keys)


def store_encodings(spark: SparkSession, cats: list[tuple[int, str, str]], path: str) -> None:
    df = spark.createDataFrame(cats, "i int, field string, category string")
    df.coalesce(1).write.mode("overwrite").parquet(path)


# Models loaded in this process, by (application id, path); saving a model drops its entry.
_LOADED: dict[tuple[str, str], tuple] = {}


class MortalityModel:
    """A stored mortality classifier with its encodings and topic model."""

    def __init__(self, path: str):
        self.path = path

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, os.path.join(self.path, "classifier"))

    def save(self, spark: SparkSession, classifier, cats, topic_model: PipelineModel, overwrite: bool) -> None:
        if self.exists(spark) and not overwrite:
            raise FileExistsError(f"a model is already stored at {self.path}")
        _LOADED.pop((spark.sparkContext.applicationId, self.path), None)
        target = os.path.join(self.path, "classifier")
        if isinstance(classifier, LogisticModel):
            classifier.save(spark, target, overwrite)
        else:
            writer = classifier.write()
            (writer.overwrite() if overwrite else writer).save(target)
        store_encodings(spark, cats, os.path.join(self.path, "encodings"))
        tpc.save_model(topic_model, os.path.join(self.path, "topics"), overwrite=True)

    def load(self, spark: SparkSession, kind: str = "forest"):
        """The stored (classifier, encodings, topic model); kept in memory for the rest of the session."""
        if kind not in ("forest", "logistic"):
            raise ValueError(f"unknown kind of model: {kind}")
        key = (spark.sparkContext.applicationId, self.path)
        if key not in _LOADED:
            stored = os.path.join(self.path, "classifier")
            classifier = RandomForestClassificationModel.load(stored) if kind == "forest" else LogisticModel.load(spark, stored)
            cats = [(int(r["i"]), r["field"], r["category"])
                    for r in spark.read.parquet(os.path.join(self.path, "encodings")).collect()]
            topic_model = PipelineModel.load(os.path.join(self.path, "topics"))
            _LOADED[key] = (classifier, cats, topic_model)
        return _LOADED[key]


def _stored_logistic(p: Pipeline):
    store = MortalityModel(p.path("models", "mortality_logistic"))
    if not store.exists(p.spark):
        _train_logistic(p)
    return store.load(p.spark, "logistic")


def _forest_store(p: Pipeline) -> MortalityModel:
    return MortalityModel(p.path("models", "mortality_forest"))


def _stored_forest(p: Pipeline):
    store = _forest_store(p)
    if not store.exists(p.spark):
        _train_forest(p)
    return store.load(p.spark, "forest")


def _forest_nodes(p: Pipeline, name: str = "mortality_forest") -> ForestNodes:
    """A stored forest in the form that scores many rows fast."""
    return ForestNodes.stored(p.path("models", name, "classifier"), p.spark)


def _scoring_forest(p: Pipeline):
    """:func:`_stored_forest` with its nodes in place of the classifier; they give the same probabilities sooner."""
    _, cats, topic_model = _stored_forest(p)
    return _forest_nodes(p), cats, topic_model


# ---------------------------------------------------------------------------------
# cohort
# ---------------------------------------------------------------------------------

def exclusion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Six exclusion flags per admission-stay pair."""
    return Pipeline(spark, folder).flags


def eligible_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays passing all exclusions, stored as the eligible population table."""
    p = Pipeline(spark, folder)
    return write_table(p.eligible, p.path("tables", "eligible"))


def cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    """60/40 split of eligible stays; stores the cohort and hold-out tables (replaced on rerun)."""
    p = Pipeline(spark, folder)
    split = write_table(p.split, p.path("tables", "population_split"))
    write_table(coh.population(split, "cohort"), p.path("tables", "cohort"))
    write_table(coh.population(split, "hold_out"), p.path("tables", "hold_out"))
    return split


def population_union(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort and hold-out stays as one table that names each stay's population."""
    p = Pipeline(spark, folder)
    cohort_split(spark, folder)
    parts = [spark.read.parquet(p.path("tables", name)).select(*STAY_KEYS, F.lit(name).alias("population"))
             for name in ("cohort", "hold_out")]
    return parts[0].union(parts[1]).distinct()


def readmission_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions with readmit_thirty, stored as a new admissions table version."""
    p = Pipeline(spark, folder)
    return write_table(p.admissions_flagged, p.path("tables", "admissions_readmit"))


def readmission_gap(spark: SparkSession, folder: str) -> DataFrame:
    return adm.readmission_gap(ClinicalTables(spark, folder).admissions)


def snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return evt.snapshot_dates(t.icustays, t.patients)


def admission_features(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).eligible_features


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return coh.stratified_split(Pipeline(spark, folder).eligible_features)


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    return coh.cv_folds(Pipeline(spark, folder).eligible_features)


# ---------------------------------------------------------------------------------
# measurements
# ---------------------------------------------------------------------------------

def lab_events_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lab table (stored) and its quarantine table of rejected rows."""
    p = Pipeline(spark, folder)
    write_table(evt.lab_events_quarantine(p.t.labevents), p.path("tables", "lab_events_quarantine"))
    return write_table(p.clean_labs, p.path("tables", "lab_events_clean"))


def extract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Broken links, repeated rows, impossible times and shifted birth dates of the extract."""
    return adt.extract_audit(ClinicalTables(spark, folder))


def lab_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning removes from each laboratory code, and why."""
    return evt.lab_code_counts(ClinicalTables(spark, folder).labevents)


def vital_events_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean vital table (stored) and its quarantine table of rejected rows."""
    p = Pipeline(spark, folder)
    write_table(evt.vital_events_quarantine(p.t.chartevents), p.path("tables", "vital_events_quarantine"))
    return write_table(p.clean_vitals, p.path("tables", "vital_events_clean"))


def lab_snapshot_wide(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return p.lab_snapshot(p.eligible)


def vital_snapshot_wide(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return p.vital_snapshot(p.eligible)


def lab_admission_wide(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return evt.lab_admission_wide(p.dealt_labs, p.eligible)


def lab_daily_wide(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return evt.lab_daily_wide(p.dealt_labs, p.stay_times(p.cohort))


def vital_daily_wide(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return evt.vital_daily_wide(p.vital_rows, p.stay_times(p.cohort))


def lab_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return evt.lab_value_profile(p.clean_labs, p.clean_vitals)


def vitals_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily-vitals stream over every chart file present, then return the maintained table."""
    p = Pipeline(spark, folder)
    out, chk = p.path("stream", "vitals_by_month", "table"), p.path("stream", "vitals_by_month", "checkpoint")
    query = vstream.start_vitals_daily_stream(spark, os.path.join(folder, "chartevents.parq[u]et"),
                                              p.t.icustays, out, chk)
    query.awaitTermination()
    if not path_exists(spark, out):
        return vstream.match_stays(evt.vital_values(p.t.chartevents), p.t.icustays).limit(0).select(
            *vstream.KEYS, *[F.lit(None).cast("double").alias(c) for c in VITAL_LABELS])
    return vstream.read_vitals_daily(spark, out)


# ---------------------------------------------------------------------------------
# features
# ---------------------------------------------------------------------------------

def range_scaled(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return p.scaled(p.eligible)


def month_cyclic(spark: SparkSession, folder: str) -> DataFrame:
    return feat.month_cyclic(Pipeline(spark, folder).eligible_features)


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return feat.age_bands(Pipeline(spark, folder).eligible_features)


def chronic_count(spark: SparkSession, folder: str) -> DataFrame:
    return feat.chronic_count(Pipeline(spark, folder).eligible_features)


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return feat.one_hot_encoding(p.eligible_features, p.encodings())


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of the cohort; those of the hold-out are stored beside them."""
    p = Pipeline(spark, folder)
    return p.model_rows(p.encodings(), p.topic_model())["cohort"]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return adm.table_profile(Pipeline(spark, folder).eligible_features)


# ---------------------------------------------------------------------------------
# descriptive aggregates
# ---------------------------------------------------------------------------------

def mortality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return adm.mortality_by_month(t.admissions, t.patients)


def mortality_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return adm.mortality_by_year_month(t.admissions, t.patients)


def mortality_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return adm.mortality_by_age_band(t.admissions, t.patients)


def los_table(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return adm.los_table(t.admissions, t.icustays)


def los_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = ClinicalTables(spark, folder)
    return adm.los_histogram(adm.los_table(t.admissions, t.icustays))


# ---------------------------------------------------------------------------------
# evaluation on the deterministic stand-in score
# ---------------------------------------------------------------------------------

def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return ev.stand_in_scores(p.eligible_features, p.t.icustays)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(_stand_in(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_metrics(_stand_in(spark, folder))


def _stored_counts(p: Pipeline, scored: DataFrame, name: str) -> DataFrame:
    """Stays of either outcome per distinct score, stored, so that the scores are computed once."""
    return write_table(ev.score_counts(scored), p.path("tables", f"score_counts_{name}"))


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_points(_stored_counts(Pipeline(spark, folder), _stand_in(spark, folder), "roc"))


def auc_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ev.auc_rank(_stored_counts(Pipeline(spark, folder), _stand_in(spark, folder), "auc"))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_sweep(_stand_in(spark, folder))


def outcome_split(spark: SparkSession, folder: str) -> DataFrame:
    return ev.outcome_split(_stand_in(spark, folder))


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ev.probability_histogram(_stand_in(spark, folder))


# ---------------------------------------------------------------------------------
# notes and topics
# ---------------------------------------------------------------------------------

def notes_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return p.notes_snapshot(p.eligible)


def notes_stay(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return nts.notes_stay(p.notes, p.stay_times(p.cohort))


def notes_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return nts.notes_daily(p.notes, p.stay_times(p.cohort))


def note_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).corpus


def note_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).corpus_tokens


def token_normalised(spark: SparkSession, folder: str) -> DataFrame:
    return nts.token_normalised(Pipeline(spark, folder).corpus_tokens)


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    return nts.bag_of_words(Pipeline(spark, folder).corpus_tokens)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return nts.vocabulary(nts.bag_of_words(Pipeline(spark, folder).corpus_tokens))


def refit_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`topic_model_fit`, replacing a stored model."""
    return topic_model_fit(spark, folder, overwrite=True)


def topic_model_fit(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Fit and store the ten-topic model, report leading terms."""
    p = Pipeline(spark, folder)
    if path_exists(spark, p.path("models", "topics")) and not overwrite:
        raise FileExistsError(f"a topic model is already stored at {p.path('models', 'topics')}")
    return tpc.topic_terms(p.topic_model(refit=True))


def topic_count_choice(spark: SparkSession, folder: str, topic_counts: list[int] = tpc.TOPIC_COUNTS) -> DataFrame:
    """Leading terms and coherence of topic models of several sizes, to choose the number of topics; none is stored."""
    p = Pipeline(spark, folder)
    docs = p.stored_tokens()
    terms = [tpc.topic_terms(tpc.fit_topic_model(docs, k)).select(F.lit(k).alias("topics"), "topic", "rank", "term")
             for k in topic_counts]
    return tpc.topic_coherence(write_table(reduce(DataFrame.union, terms), p.path("tables", "topic_count_terms")), docs)


def topic_top2(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return p.topics(p.topic_model(), p.notes_snapshot(p.eligible), ["subject_id", "hadm_id"])


# ---------------------------------------------------------------------------------
# daily panel
# ---------------------------------------------------------------------------------

def stay_calendar(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return day.stay_calendar(p.stay_times(p.cohort))


def _daily_panel(p: Pipeline, population: DataFrame) -> DataFrame:
    stays = p.stay_times(population)
    return day.daily_panel(day.stay_calendar(stays), evt.lab_days(p.dealt_labs, stays),
                           evt.vital_days(p.vital_rows, stays), nts.notes_daily(p.notes, stays),
                           p.eligible_features)


def daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return _daily_panel(p, p.cohort)


def daily_panel_filled(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return day.daily_panel_filled(_daily_panel(p, p.cohort), p.eligible_features)


# ---------------------------------------------------------------------------------
# models
# ---------------------------------------------------------------------------------

def retrain_mortality_model(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`train_mortality_model`, replacing a stored model."""
    return train_mortality_model(spark, folder, overwrite=True)


def train_mortality_model(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Fit the forest on the cohort, store it with encodings and topics, score the hold-out."""
    return _train_forest(Pipeline(spark, folder), overwrite)


def _train_forest(p: Pipeline, overwrite: bool = False) -> DataFrame:
    if _forest_store(p).exists(p.spark) and not overwrite:
        raise FileExistsError(f"a model is already stored at {_forest_store(p).path}")
    cats, tm = p.encodings(), p.topic_model()
    tables = p.model_rows(cats, tm)
    model = mdl.train_forest(tables["cohort"])
    _forest_store(p).save(p.spark, model, cats, tm, overwrite=overwrite)
    return mdl.score(model, tables["hold_out"], [*STAY_KEYS, "label"]).drop("prediction")


def train_lr_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the L2 logistic model on the cohort, store it, score the hold-out."""
    return _train_logistic(Pipeline(spark, folder))


def _train_logistic(p: Pipeline) -> DataFrame:
    cats, tm = p.encodings(), p.topic_model()
    tables = p.model_rows(cats, tm)
    model = mdl.train_logistic(tables["cohort"])
    MortalityModel(p.path("models", "mortality_logistic")).save(p.spark, model, cats, tm, overwrite=True)
    return mdl.score(model, tables["hold_out"], [*STAY_KEYS, "label"]).drop("prediction")


def _cohort_cv(p: Pipeline) -> tuple[DataFrame, DataFrame]:
    """Stored model rows of the cohort and their folds."""
    table = p.model_rows(p.encodings(), p.topic_model())["cohort"]
    return table, write_table(coh.cv_folds(p.cohort_features), p.path("tables", "cv_folds"))


def lr_regularisation_sweep(spark: SparkSession, folder: str) -> DataFrame:
    table, folds = _cohort_cv(Pipeline(spark, folder))
    return mdl.lr_regularisation_sweep(table, folds)


def grid_search(spark: SparkSession, folder: str, trees: list[int] = mdl.GRID_TREES,
                depths: list[int] = mdl.GRID_DEPTHS) -> DataFrame:
    """Cross-validated forest grid; the best setting is refitted on the cohort and stored."""
    p = Pipeline(spark, folder)
    table, folds = _cohort_cv(p)
    largest = mdl.forest(max(trees), max(depths))
    result = mdl.grid_result(grid_fold_aucs(table, folds, trees, depths, largest, p.path("models", "grid_folds")))
    best = mdl.train_forest(table, result.best_trees, result.best_depth)
    MortalityModel(p.path("models", "grid_best_forest")).save(spark, best, p.encodings(), p.topic_model(),
                                                               overwrite=True)
    return result.table


def score_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Score the hold-out stays with the stored forest; scores are stored."""
    p = Pipeline(spark, folder)
    model, cats, tm = _stored_forest(p)
    return write_table(mdl.score(model, p.model_rows(cats, tm)["hold_out"], STAY_KEYS), p.path("tables", "hold_out_scores"))


def _hold_out_counts(p: Pipeline, stored_model: tuple, name: str) -> DataFrame:
    """Hold-out stays of either outcome per distinct score of a stored model."""
    model, cats, tm = stored_model
    scored = mdl.score(model, p.model_rows(cats, tm)["hold_out"], ["label"])
    return _stored_counts(p, scored.withColumnRenamed("probability", "score"), name)


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and threshold metrics of the stored forest on the hold-out; ROC points stored."""
    p = Pipeline(spark, folder)
    counts = _hold_out_counts(p, _scoring_forest(p), "hold_out")
    write_table(ev.roc_points(counts), p.path("tables", "hold_out_roc"))
    return ev.summary(counts)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out performance of the stored forest and the stored logistic model, one row each."""
    p = Pipeline(spark, folder)
    rows = [ev.summary(_hold_out_counts(p, stored_model, name)).select(
                F.lit(name).alias("model"), "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "auc")
            for name, stored_model in (("rf", _scoring_forest(p)), ("lr", _stored_logistic(p)))]
    return rows[0].union(rows[1])


def model_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out probabilities of forest and logistic model, their mean, and those of a forest that also sees the logistic one.

    While that second forest is fitted, each cohort stay's logistic probability comes from a model of the other folds.
    The forest is stored like the others, and so is a table that compares the four probabilities.
    """
    p = Pipeline(spark, folder)
    (forest, *of_forest), (logistic, cats, tm) = _scoring_forest(p), _stored_logistic(p)
    rows = p.model_rows(*of_forest)
    rf = write_table(mdl.score(forest, rows["hold_out"], ["icustay_id"]), p.path("tables", "ensemble_forest"))
    if (cats, tm.uid) != (of_forest[0], of_forest[1].uid):  # fitted on other encodings or topics
        rows = p.model_rows(cats, tm)
    folds = write_table(coh.cv_folds(p.cohort_features), p.path("tables", "cv_folds"))
    unseen = reduce(DataFrame.union, mdl.logistic_fold_scores(rows["cohort"], folds, {"lr": LogisticFit(mdl.LR_C)}).values())
    learned = write_table(mdl.with_feature(rows["cohort"], unseen.withColumnRenamed("score", "lr"), "lr"), p.path("tables", "stacked_rows"))
    stacked = mdl.train_forest(learned)
    MortalityModel(p.path("models", "mortality_stacked")).save(spark, stacked, cats, tm, overwrite=True)

    lr = mdl.score(logistic, rows["hold_out"], ["icustay_id"]).withColumnRenamed("probability", "lr")
    both = mdl.with_feature(rows["hold_out"], lr, "lr").withColumn("lr", F.element_at("features", -1))
    scored = mdl.score(_forest_nodes(p, "mortality_stacked"), both, [*STAY_KEYS, "label", "lr"]).withColumnRenamed("probability", "stacked")
    result = write_table(scored.join(rf.select("icustay_id", F.col("probability").alias("rf")), "icustay_id").select(
        *STAY_KEYS, "label", "rf", "lr", ((F.col("rf") + F.col("lr")) / 2).alias("averaged"), "stacked"), p.path("tables", "ensemble_scores"))
    rows_of = [ev.summary(ev.score_counts(result.select("label", F.col(name).alias("score")))).select(
        F.lit(name).alias("model"), "auc", "accuracy", "precision", "recall") for name in ("rf", "lr", "averaged", "stacked")]
    write_table(reduce(DataFrame.union, rows_of), p.path("tables", "ensemble_comparison"))
    return result


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted risk against observed deaths in tenths of the hold-out stays, for the forest and the logistic model."""
    p, parts = Pipeline(spark, folder), []
    for name, (model, cats, tm) in (("rf", _stored_forest(p)), ("lr", _stored_logistic(p))):
        scored = mdl.score(model, p.model_rows(cats, tm)["hold_out"], ["icustay_id", "label"])
        stored = write_table(scored.select("icustay_id", "label", F.col("probability").alias("score")), p.path("tables", f"calibrated_{name}"))
        parts.append(ev.risk_calibration(stored).select(F.lit(name).alias("model"), "*"))
    return parts[0].union(parts[1])


SUBGROUPS = ["gender", "age_deci", "admission_type", "first_careunit", "insurance", "relig", "marital", "seen"]


def holdout_subgroups(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out performance of the stored forest per subgroup, and by whether training saw the patient or admission."""
    p = Pipeline(spark, folder)
    model, cats, tm = _stored_forest(p)
    scored = mdl.score(model, p.model_rows(cats, tm)["hold_out"], ["icustay_id", "label"])
    admissions, persons = (p.cohort.select(c).distinct().withColumn(f"seen_{c}", F.lit(True)) for c in ("hadm_id", "subject_id"))
    seen = F.when(F.col("seen_hadm_id"), "admission").when(F.col("seen_subject_id"), "person").otherwise("new")
    stays = (p.features(p.hold_out).withColumn("age_deci", feat.age_decade(F.col("age_"))).join(admissions, "hadm_id", "left")
             .join(persons, "subject_id", "left").withColumn("seen", seen).join(scored, "icustay_id"))
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("subgroup")) for d in SUBGROUPS])
    return ev.subgroup_performance(stays.select("label", F.col("probability").alias("score"), F.inline(groups)), ["dimension", "subgroup"])


def mean_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ROC curve of the logistic model over the cross-validation folds."""
    table, folds = _cohort_cv(Pipeline(spark, folder))
    scores = mdl.logistic_fold_scores(table, folds, {"lr": LogisticFit(mdl.LR_C)})
    return ev.mean_roc(list(scores.values()))


def feature_importance_top10(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    model, cats, _ = _stored_forest(p)
    names = [n for n, _ in feat.model_feature_columns(cats)]
    return mdl.feature_importance(model, names)


FEATURE_VERSIONS_BASE = ["gender", "age_deci"]


def feature_versions(cats) -> tuple[dict[str, list[str]], list[str]]:
    """Cumulative feature-set versions over the version table's column names."""
    hot = sorted(feat.feature_name(i, c) for i, _, c in cats)

    def field(i: int) -> list[str]:
        return [h for h in hot if h.startswith(f"x{i}_")]

    base = FEATURE_VERSIONS_BASE + field(0) + field(1)
    v0 = base + ["admit_month_transform"]
    v1 = v0 + field(4) + field(2) + field(3)
    v2 = v1 + feat.CHRONIC_COLUMNS
    v25 = v1 + ["chronic"]
    adm_labs = [f"adm_{c}" for c in LAB_LABELS]
    v3 = v25 + adm_labs
    v4 = v25 + feat.SCALED_COLUMNS + ["top2", "top1"]
    versions = {"baseline": base, "v_0": v0, "v_1": v1, "v_2": v2, "v_2_5": v25, "v_3": v3, "v_4": v4}
    all_names = list(dict.fromkeys(v2 + v3 + v4))
    return versions, all_names


def feature_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    cats, tm = p.encodings(), p.topic_model()
    versions, all_names = feature_versions(cats)
    stays = p.cohort
    topics = p.topics(tm, p.notes_snapshot(stays), ["subject_id", "hadm_id"])
    adm_wide = evt.lab_admission_wide(p.dealt_labs, stays)
    adm_scaled = adm_wide.select("subject_id", "hadm_id", *[
        feat.range_distance(F.col(c), *feat.NORMAL_RANGES[c]).alias(f"adm_{c}") for c in LAB_LABELS])
    j = (p.features(stays).join(p.scaled(stays), ["subject_id", "hadm_id"], "left")
         .join(adm_scaled, ["subject_id", "hadm_id"], "left")
         .join(topics, ["subject_id", "hadm_id"], "left")
         .withColumn("label", F.col("death_4_days").cast("int")))
    exprs = dict(feat.model_feature_columns(cats))
    exprs.update({c: F.col(c) for c in feat.CHRONIC_COLUMNS})
    exprs.update({f"adm_{c}": F.col(f"adm_{c}") for c in LAB_LABELS})
    rows = feat.assemble(j, [(n, exprs[n]) for n in all_names], ["icustay_id", "label"])
    table = write_table(rows, p.path("tables", "feature_version_rows"))
    folds = write_table(coh.cv_folds(p.cohort_features), p.path("tables", "cv_folds"))
    return mdl.feature_version_comparison(table, folds, versions, all_names)


RISK_COLUMNS = [*STAY_KEYS, "day_n", "dos", "mortality_risk"]


def _scored_days(p: Pipeline, stays: DataFrame, date: str | None = None, last: int | None = None) -> DataFrame:
    """Model features and risk of every day of ``stays``, of one date or of the ``last`` days of each stay, by the stored forest.

    Topics are found once for each day's notes and carried forward like measurements.
    """
    _, cats, tm = _stored_forest(p)
    times, features = p.stay_times(stays), p.features(stays)
    if date is not None:
        times = times.filter(F.to_date(F.lit(date)).between(F.to_date("intime"), F.to_date("outtime")))
    notes = nts.notes_daily(p.notes, times).filter(F.col("echo_ecg").isNotNull())  # else earlier topics stay
    topics = p.topics(tm, notes, [*STAY_KEYS, "chartdate"])
    panel = day.daily_panel(day.stay_calendar(times), evt.lab_days(p.dealt_labs, times),
                            evt.vital_days(p.vital_rows, times), topics, features, ("top1", "top2"))
    filled = day.forward_fill(panel, [*feat.SCALED_COLUMNS, "top1", "top2"])
    if date is not None:
        filled = filled.filter(F.col("dos") == F.to_date(F.lit(date)))
    if last is not None:
        filled = day.last_days(filled, last)
    measured = filled.withColumn("measured", F.array(*feat.SCALED_COLUMNS))
    rows = measured.join(features, STAY_KEYS).withColumns(
        {c: feat.range_distance(F.col(c), *feat.NORMAL_RANGES[c]) for c in feat.SCALED_COLUMNS})
    keys = [*STAY_KEYS, "day_n", "dos", "label", "measured"]
    table = feat.assemble(rows.withColumn("label", F.col("death_4_days").cast("int")), feat.model_feature_columns(cats), keys)
    return mdl.score(_forest_nodes(p), table, [*keys, "feature_names", "features"]).withColumnRenamed("probability", "mortality_risk")


def _stored_risks(p: Pipeline) -> DataFrame | None:
    """The stored daily scores, if they come from the model that is stored now."""
    path = p.path("tables", "daily_risk_scores")
    if not path_exists(p.spark, path):
        return None
    risks = p.spark.read.parquet(path)
    return None if risks.filter(F.col("model") == _stored_forest(p)[0].uid).isEmpty() else risks


def daily_risk_scores(spark: SparkSession, folder: str, date: str | None = None) -> DataFrame:
    """Score every stay-day, or those of one ``date``, in the stored table and its CSV export.

    Both are partitioned by month, so they hold few files.  A run for one date replaces that date's rows within its month;
    if the other dates have no scores of the present model, all are scored.
    """
    p = Pipeline(spark, folder)
    table, export = p.path("tables", "daily_risk_scores"), p.path("exports", "daily_risk_csv")
    single = date is not None and _stored_risks(p) is not None
    scores = _scored_days(p, p.cohort, date if single else None).select(
        *RISK_COLUMNS, F.lit(_stored_forest(p)[0].uid).alias("model"), F.date_format("dos", "yyyy-MM").alias("month"))
    if single:
        risks = replace_rows(scores, table, F.col("dos") == F.to_date(F.lit(date)), "month", [date[:7]])
    else:
        risks = write_table(scores, table, ["month"])
    write_csv(risks.select(*RISK_COLUMNS, "month"), export, ["month"], replace_partitions=single)
    return (risks if date is None else risks.filter(F.col("dos") == F.to_date(F.lit(date)))).select(RISK_COLUMNS)


def scored_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay-day's model features with its risk and the stay's outcome; also as CSV, one column per feature."""
    p = Pipeline(spark, folder)
    columns = [*STAY_KEYS, "day_n", "dos", "feature_names", "features", "mortality_risk", "label"]
    table = write_table(_scored_days(p, p.cohort).select(columns), p.path("tables", "scored_features"))
    names = [name for name, _ in feat.model_feature_columns(_stored_forest(p)[1])]
    write_csv(table.select(*STAY_KEYS, "day_n", "dos", *[F.col("features")[i].alias(n) for i, n in enumerate(names)],
                           "mortality_risk", "label"), p.path("exports", "scored_features_csv"))
    return table


def daily_risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How far each stay-day's risk would fall if one abnormal laboratory value or vital sign were normal."""
    p = Pipeline(spark, folder)
    _, cats, _ = _stored_forest(p)
    days = write_table(_scored_days(p, p.eligible).select(*STAY_KEYS, "day_n", "dos", "features", "measured", "mortality_risk"),
                       p.path("tables", "scored_days"))
    return mdl.risk_drivers(_forest_nodes(p), days, feat.SCALED_COLUMNS, [name for name, _ in feat.model_feature_columns(cats)])


def early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and how long before death the daily risk of each hold-out stay first warned."""
    p = Pipeline(spark, folder)
    return day.early_warnings(_scored_days(p, p.hold_out), p.t.patients)


class _WardPipeline(Pipeline):
    """A pipeline over arrived events that reads its stays' features instead of deriving them for every batch."""

    def __init__(self, tables: ClinicalTables, stored_features: DataFrame):
        super().__init__(tables.spark, tables.folder, tables)
        self.stored_features = stored_features

    def features(self, stays: DataFrame) -> DataFrame:
        return self.stored_features.join(stays.select("icustay_id"), "icustay_id", "left_semi")


def ward_status(spark: SparkSession, folder: str) -> WardStatus:
    """The continuously kept status of all eligible stays under the stored forest; another forest gets a table of its own."""
    p = Pipeline(spark, folder)
    path = p.path("stream", "ward_status", _stored_forest(p)[0].uid)
    months = p.t.admissions.select("hadm_id", F.date_format("admittime", "yyyy-MM").alias("month"))
    features = write_table(p.eligible_features.join(months, "hadm_id"), f"{path}/features")

    def status_of(tables: ClinicalTables, stays: DataFrame) -> DataFrame:
        return day.latest_status(_scored_days(_WardPipeline(tables, features.drop("month")), stays, last=2))

    return WardStatus(folder, months, features.select(*STAY_KEYS, "month"), status_of, path)


def live_ward_status(spark: SparkSession, folder: str) -> DataFrame:
    """Take in all laboratory, chart and note rows that have arrived, then return every stay's latest condition and risk."""
    status = ward_status(spark, folder)
    status.start({name: os.path.join(folder, f"{name}.parq[u]et") for name in USED_ROWS}).awaitTermination()
    return status.table().select(*STAY_KEYS, "dos", "day_n", *LAB_LABELS, *VITAL_LABELS, "mortality_risk", "risk_change")


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the daily panel of all eligible stays is measured, carried forward or missing."""
    p = Pipeline(spark, folder)
    return day.panel_coverage(_daily_panel(p, p.eligible))


def _ward(p: Pipeline) -> DataFrame:
    risks = _stored_risks(p)
    return wrd.ward_sample(daily_risk_scores(p.spark, p.folder) if risks is None else risks.select(RISK_COLUMNS))


def ward_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _ward(Pipeline(spark, folder))


def ward_rebased(spark: SparkSession, folder: str) -> DataFrame:
    """Re-based ward extract, also written as CSV with a header."""
    p = Pipeline(spark, folder)
    rebased = write_table(wrd.ward_rebased(_ward(p)), p.path("tables", "ward_rebased"))
    write_csv(rebased, p.path("exports", "ward_csv"))
    return rebased


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names)
# stating what each job above returns, wherever the result is fixed exactly.
# ---------------------------------------------------------------------------------

_ELIGIBLE_SQL = coh.ELIGIBLE_STAYS_SQL
_COHORT_SQL = coh.COHORT_STAYS_SQL
_ELIGIBLE_FEATURES_SQL = adm.admission_features_sql(_ELIGIBLE_SQL)
_COHORT_FEATURES_SQL = adm.admission_features_sql(_COHORT_SQL)
_ELIGIBLE_SNAPSHOT_SQL = (f"SELECT d.* FROM ({evt.SNAPSHOT_DATES_SQL}) d "
                          f"WHERE d.icustay_id IN (SELECT icustay_id FROM ({_ELIGIBLE_SQL}) e)")
_STAND_IN_SQL = ev.stand_in_scores_sql(_ELIGIBLE_FEATURES_SQL)

EXTRACT_AUDIT_SQL = adt.EXTRACT_AUDIT_SQL
EXCLUSION_FLAGS_SQL = coh.EXCLUSION_FLAGS_SQL
ELIGIBLE_STAYS_SQL = coh.ELIGIBLE_STAYS_SQL
COHORT_SPLIT_SQL = coh.COHORT_SPLIT_SQL
READMISSION_FLAGS_SQL = adm.READMISSION_FLAGS_SQL
READMISSION_GAP_SQL = adm.READMISSION_GAP_SQL
SNAPSHOT_DATES_SQL = evt.SNAPSHOT_DATES_SQL
ADMISSION_FEATURES_SQL = _ELIGIBLE_FEATURES_SQL
STAY_CALENDAR_SQL = day.stay_calendar_sql(_COHORT_SQL)
DAILY_PANEL_SQL = day.daily_panel_sql(_COHORT_SQL, _ELIGIBLE_FEATURES_SQL)
DAILY_PANEL_FILLED_SQL = day.daily_panel_filled_sql(_COHORT_SQL, _ELIGIBLE_FEATURES_SQL)
CONFUSION_MATRIX_SQL = ev.confusion_matrix_sql(_STAND_IN_SQL)
CLASSIFICATION_METRICS_SQL = ev.classification_metrics_sql(_STAND_IN_SQL)
ROC_POINTS_SQL = ev.roc_points_sql(_STAND_IN_SQL)
AUC_RANK_SQL = ev.auc_rank_sql(_STAND_IN_SQL)
THRESHOLD_SWEEP_SQL = ev.threshold_sweep_sql(_STAND_IN_SQL)
OUTCOME_SPLIT_SQL = ev.outcome_split_sql(_STAND_IN_SQL)
PROBABILITY_HISTOGRAM_SQL = ev.probability_histogram_sql(_STAND_IN_SQL)
LAB_EVENTS_CLEAN_SQL = evt.LAB_EVENTS_CLEAN_SQL
VITAL_EVENTS_CLEAN_SQL = evt.VITAL_EVENTS_CLEAN_SQL
LAB_SNAPSHOT_WIDE_SQL = evt.snapshot_wide_sql(evt.LAB_EVENTS_CLEAN_SQL, _ELIGIBLE_SQL, LAB_LABELS, "avg")
VITAL_SNAPSHOT_WIDE_SQL = evt.snapshot_wide_sql(evt.VITAL_EVENTS_CLEAN_SQL, _ELIGIBLE_SQL, VITAL_LABELS, "max")
LAB_ADMISSION_WIDE_SQL = evt.lab_admission_wide_sql(_ELIGIBLE_SQL)
LAB_DAILY_WIDE_SQL = evt.daily_wide_sql(evt.LAB_EVENTS_CLEAN_SQL, _COHORT_SQL, LAB_LABELS, "avg", False)
VITAL_DAILY_WIDE_SQL = evt.daily_wide_sql(evt.VITAL_EVENTS_CLEAN_SQL, _COHORT_SQL, VITAL_LABELS, "max", True)
VITALS_DAILY_STREAM_SQL = evt.VITALS_DAILY_ALL_STAYS_SQL
RANGE_SCALED_SQL = feat.range_scaled_sql(_ELIGIBLE_SQL)
MONTH_CYCLIC_SQL = feat.month_cyclic_sql(_ELIGIBLE_FEATURES_SQL)
AGE_BANDS_SQL = feat.age_bands_sql(_ELIGIBLE_FEATURES_SQL)
CHRONIC_COUNT_SQL = feat.chronic_count_sql(_ELIGIBLE_FEATURES_SQL)
ONE_HOT_ENCODING_SQL = feat.one_hot_encoding_sql(_COHORT_FEATURES_SQL, _ELIGIBLE_FEATURES_SQL)
MORTALITY_BY_MONTH_SQL = adm.MORTALITY_BY_MONTH_SQL
MORTALITY_BY_YEAR_MONTH_SQL = adm.MORTALITY_BY_YEAR_MONTH_SQL
MORTALITY_BY_AGE_BAND_SQL = adm.MORTALITY_BY_AGE_BAND_SQL
LOS_TABLE_SQL = adm.LOS_TABLE_SQL
LOS_HISTOGRAM_SQL = adm.LOS_HISTOGRAM_SQL
NOTES_SNAPSHOT_SQL = nts.notes_snapshot_sql(_ELIGIBLE_SNAPSHOT_SQL)
NOTES_STAY_SQL = nts.notes_stay_sql(_COHORT_SQL)
NOTES_DAILY_SQL = nts.notes_daily_sql(_COHORT_SQL)
NOTE_CORPUS_SQL = nts.NOTE_CORPUS_SQL
NOTE_TOKENS_SQL = nts.NOTE_TOKENS_SQL
BAG_OF_WORDS_SQL = nts.BAG_OF_WORDS_SQL
VOCABULARY_SQL = nts.VOCABULARY_SQL
