"""Sampling, forest and vote jobs over a checklist dataset folder.

The ARFF export (header lines plus data lines) is typed by its header; its
``RECORD_ID`` is the row id and ``Agelaius_phoeniceus`` the class.  Saved
votes from an earlier forest run are averaged into scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.functions.draws import uniform
from plumage.operators import forest, sampling
from plumage.operators.saved_forest import SavedForest, forest_votes, load_forest, save_forest, score_table
from plumage.plans.dataset import ID_COLUMN, LOAD_TIME_COLUMN, ChecklistDataset
from plumage.session import checkpoint_dir, scratch_path
from plumage.sources import arff, votes as vote_files

ID = "RECORD_ID"
LABEL = "Agelaius_phoeniceus"
TEST_RATE = 0.2          # X / M with X = M / 5
N_TREES = 10
BAG_RATE = 0.5           # N / (M - X) with N = (M - X) / 2


def _header(ds: ChecklistDataset) -> arff.ArffHeader:
    return arff.read_header(ds.arff_header)


def arff_rows(ds: ChecklistDataset) -> DataFrame:
    """ARFF data rows (blank, whitespace-only and comment lines dropped) with their id and source."""
    return arff.data_lines(ds.arff_data).select(
        "file_name", "line_no", "line", arff.first_cell_id("line").alias(ID))


def read_arff_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The ARFF export typed by its header: numeric attributes as doubles, nominal as text."""
    ds = ChecklistDataset(spark, folder)
    return arff.read_arff(ds.arff_data, _header(ds))


def encode_nominal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every ARFF row and attribute as a number: declared position for nominal values."""
    ds = ChecklistDataset(spark, folder)
    header = _header(ds)
    typed = arff.read_arff(ds.arff_data, header)
    cells = []
    for a in header.attributes:
        if a.name == ID:
            continue
        value = forest.declared_index_sql(a.name, a.values) if a.nominal else \
            f"CAST(`{a.name}` AS DOUBLE)"
        cells.append(f"struct('{a.name}' AS attribute, {value} AS value, "
                     f"{'true' if a.name == LABEL else 'false'} AS is_label)")
    return typed.select(F.col(ID).cast("bigint").alias(ID),
                        F.expr(f"inline(array({', '.join(cells)}))"))


def label_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class of the label with its share of labelled rows (the majority rate to beat)."""
    ds = ChecklistDataset(spark, folder)
    header = _header(ds)
    typed = arff.read_arff(ds.arff_data, header)
    lab = header.attribute(LABEL)
    counts = typed.groupBy(F.col(LABEL).alias("class_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    labelled = Window.partitionBy(F.col("class_value").isNull())
    return counts.select(
        "class_value",
        F.expr(forest.declared_index_sql("class_value", lab.values)).cast("int").alias("class_index"),
        "n_rows",
        F.when(F.col("class_value").isNotNull(),
               F.col("n_rows") / F.sum("n_rows").over(labelled)).alias("share"))


# --- sampling ------------------------------------------------------------

def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each ARFF row marked test or train by its keyed draw (rate one fifth)."""
    rows = arff_rows(ChecklistDataset(spark, folder))
    return sampling.holdout_split(rows, ID, TEST_RATE).select(ID, "is_test")


def fraction_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each ARFF row marked test or train for a test fraction of 0.2 with the second seed."""
    rows = arff_rows(ChecklistDataset(spark, folder))
    return sampling.fraction_split(rows, ID, 0.2).select(ID, "is_test")


def _bags(ds: ChecklistDataset) -> DataFrame:
    rows = sampling.holdout_split(arff_rows(ds), ID, TEST_RATE)
    return sampling.sample_bags(rows.where(~F.col("is_test")), ID, N_TREES, BAG_RATE)


def tree_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows assigned to the bags of 10 trees, each joining each bag at rate one half."""
    return _bags(ChecklistDataset(spark, folder)).select("tree_id", ID)


def bag_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Each tree's bag resampled with replacement to its own size by keyed draws."""
    return _draws(ChecklistDataset(spark, folder)).select("tree_id", "draw_no", ID)


def _draws(ds: ChecklistDataset) -> DataFrame:
    """Bootstrap draws over all training rows, labelled or not, as row keys."""
    keys = [ID, "file_name", "line_no"]
    return sampling.bootstrap(_bags(ds).select("tree_id", *keys), keys)


# --- forests -------------------------------------------------------------

def _encoded(ds: ChecklistDataset, seed: int = sampling.SPLIT_SEED):
    checkpoint_dir(ds.spark)
    header = _header(ds)
    typed = arff.read_arff(ds.arff_data, header, keep=("file_name", "line_no"))
    enc, feats, n_classes, bins = forest.encode(typed, header, LABEL, exclude=(ID,),
                                                keep=("file_name", "line_no", ID))
    enc = enc.withColumn(ID, F.col(ID).cast("bigint")).withColumn(
        "is_test", uniform(seed, "split", F.col(ID)) < F.lit(TEST_RATE))
    return enc.where(F.col("label").isNotNull()), feats, bins


def _forest_votes(spark: SparkSession, folder: str) -> DataFrame:
    ds = ChecklistDataset(spark, folder)
    enc, feats, bins = _encoded(ds)
    enc = enc.checkpoint()
    model = forest.train_forest(enc.where(~F.col("is_test")), len(feats), bins, N_TREES, BAG_RATE)
    return forest_votes(model, enc.where(F.col("is_test")), ID)


def per_tree_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out labelled ARFF row scored by each of 10 trees; one vote file per tree."""
    votes = _forest_votes(spark, folder)
    out = scratch_path(spark, "votes")
    votes.write.parquet(out + "/table")
    saved = spark.read.parquet(out + "/table")
    vote_files.write_votes(saved, out + "/step01")
    return saved


def votes_per_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Number of held-out rows each tree of the forest scored."""
    return forest.votes_per_tree(_forest_votes(spark, folder))


def forest_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Bagged 10-tree forest, held-out rows scored by the mean vote; writes vote and score files."""
    votes = per_tree_votes(spark, folder)
    scores = vote_files.average_votes(votes, n_trees=N_TREES)
    out = scratch_path(spark, "scores")
    scores.write.parquet(out + "/table")
    saved = spark.read.parquet(out + "/table")
    vote_files.write_scores(saved, out + "/step02")
    return saved


def train_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 10-tree forest on the training rows and save it; one summary row per tree."""
    ds = ChecklistDataset(spark, folder)
    enc, feats, bins = _encoded(ds)
    model = forest.train_forest(enc.where(~F.col("is_test")), len(feats), bins, N_TREES, BAG_RATE)
    path = scratch_path(spark, "forest-model")
    model.save(path)
    return spark.createDataFrame(
        [(t, tree.depth, tree.numNodes, path) for t, tree in enumerate(model.trees)],
        "tree_id int, depth int, num_nodes int, model_path string")


def forest_from_bags(spark: SparkSession, folder: str) -> DataFrame:
    """One tree per bootstrapped bag, as the two-stage procedure does; scored by the mean vote.

    How often each tree drew a row is the row's weight for that tree, so features are written once,
    whatever the number of trees and draws.
    """
    ds = ChecklistDataset(spark, folder)
    enc, feats, bins = _encoded(ds)
    drawn = _draws(ds).groupBy("file_name", "line_no").agg(F.array(
        *[F.count(F.when(F.col("tree_id") == t, 1)).cast("double") for t in range(N_TREES)]).alias("weights"))
    out = scratch_path(spark, "weighted-rows")
    # Rows without a label take part in the draws and drop out here.
    enc.join(drawn, ["file_name", "line_no"], "left").write.parquet(out)
    rows = spark.read.parquet(out)
    sizes = rows.agg(*[F.sum(F.get("weights", t)) for t in range(N_TREES)]).first()
    trees = []
    for t, size in enumerate(sizes):
        if not size:
            raise ValueError(f"the bag of tree {t} is empty")
        bag = rows.withColumn("weight", F.get("weights", t)).where("weight > 0")
        trees.append(forest.train_tree(bag, len(feats), bins, seed=1000 + t, draws=int(size)).trees[0])
    votes = forest.predict_per_tree(trees, rows.where(F.col("is_test")), ID)
    return vote_files.average_votes(votes, n_trees=N_TREES)


def _table_votes_forest(ds: ChecklistDataset) -> SavedForest:
    """The forest trained on all labelled ARFF rows, with its attributes."""
    header = _header(ds)
    rows, feats, bins = _encoded(ds)
    model = forest.train_forest(rows, len(feats), bins, N_TREES, BAG_RATE)
    return SavedForest(model, tuple(header.attribute(name) for name in feats), header.attribute(LABEL))


def score_new_checklists(spark: SparkSession, folder: str) -> DataFrame:
    """Where the labelled species is likely: every checklist of the wide table scored with a saved forest.

    The forest learns from all labelled ARFF rows, is saved and loaded again, and
    finds its features in the wide table by name.  A score is the trees' mean
    class index; equal features get equal scores.
    """
    ds = ChecklistDataset(spark, folder)
    path = scratch_path(spark, "saved-forest")
    save_forest(_table_votes_forest(ds), path)
    scored = score_table(load_forest(spark, path), ds.rows)
    return scored.select(f"row.{ID_COLUMN}", f"row.{LOAD_TIME_COLUMN}", "mean_prediction", "n_votes")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """What the forest looks at: each attribute's share of all entropy that its splits remove.

    A split counts with the training rows that reach it.  Each tree's shares are
    scaled to one before they are averaged, so every tree has the same say.
    """
    enc, feats, bins = _encoded(ChecklistDataset(spark, folder))
    model = forest.train_forest(enc.where(~F.col("is_test")), len(feats), bins, N_TREES, BAG_RATE)
    return spark.createDataFrame(list(zip(feats, model.featureImportances.toArray().tolist())),
                                 "attribute string, importance double")


def single_tree_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """One tree with at least 50 rows per leaf on 80% of the rows; predictions for the other 20%."""
    ds = ChecklistDataset(spark, folder)
    enc, feats, bins = _encoded(ds, seed=sampling.FRACTION_SEED)
    enc = enc.checkpoint()
    model = forest.single_tree(enc.where(~F.col("is_test")), bins)
    return model.transform(enc.where(F.col("is_test"))).select(
        F.col(ID).alias("row_id"), "prediction", "label")


# --- saved votes ---------------------------------------------------------

def parse_vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Saved vote lines as one row per vote with its tree."""
    return vote_files.parse_votes(ChecklistDataset(spark, folder).votes)


def _saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    return vote_files.average_votes(vote_files.parse_votes(ChecklistDataset(spark, folder).votes))


def average_saved_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Saved votes averaged per row id; writes score lines."""
    out = scratch_path(spark, "saved-scores")
    _saved_scores(spark, folder).write.parquet(out + "/table")
    saved = spark.read.parquet(out + "/table")
    vote_files.write_scores(saved, out + "/lines")
    return saved


def saved_votes_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the saved forest votes match their labels, in one row."""
    scores = _saved_scores(spark, folder)
    # First per vote count (a handful of rows), then overall: the full rate is the share
    # of rows at the largest vote count, with no join back to the scores.
    per = scores.groupBy("n_votes").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.abs(F.col("mean_prediction") - F.col("label"))).alias("_err"),
        F.sum((F.col("mean_prediction") == F.col("label")).cast("long")).alias("_exact"))
    return per.agg(F.sum("_rows").alias("n_rows"),
                   (F.sum("_err") / F.sum("_rows")).alias("mean_abs_error"),
                   (F.sum("_exact") / F.sum("_rows")).alias("exact_rate"),
                   (F.max_by("_rows", "n_votes") / F.sum("_rows")).alias("full_rate"))


def forest_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The saved forest's error with one tree, two trees and so on, to choose the number of trees."""
    return vote_files.error_by_size(vote_files.parse_votes(ChecklistDataset(spark, folder).votes))


def normalize_vote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Saved vote lines rewritten in clean form, one folder per tree."""
    parsed = vote_files.parse_votes(ChecklistDataset(spark, folder).votes)
    lines = parsed.select("tree_id", vote_files.vote_line("row_id", "prediction", "label").alias("line"))
    out = scratch_path(spark, "clean-votes")
    lines.write.partitionBy("tree_id").text(out)
    return spark.read.text(out).select(F.col("tree_id").cast("int"), F.col("value").alias("line"))


def score_lines_text(spark: SparkSession, folder: str) -> DataFrame:
    """Averaged saved votes as ``row_id,mean_prediction,label`` lines, also written as text."""
    scores = _saved_scores(spark, folder)
    lines = scores.select("row_id", vote_files.score_line("row_id", "mean_prediction", "label")
                          .alias("line"))
    out = scratch_path(spark, "score-lines")
    lines.write.parquet(out)
    saved = spark.read.parquet(out)
    saved.select("line").write.text(out + "-text")
    return saved
