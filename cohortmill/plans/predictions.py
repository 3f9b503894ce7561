"""Models trained on the stored star schema: publication prediction, hiring prediction and subject clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from cohortmill.functions.lists import split_list
from cohortmill.operators import learning
from cohortmill.operators.joins import lookup
from cohortmill.plans.subject_reports import subjects_taken
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

PUBLICATION_QUALITY = "publication_quality.json"
HIRING_QUALITY = "hiring_quality.json"
PROFILES = "subject_profiles"

_WORD_FEATURES = 1 << 15
_SUBJECT_FEATURES = 1 << 13


def _feature_token(prefix: str, column: str) -> Column:
    return concat(lit(f"{prefix}="), col(column).cast("string"))


def _train_and_score(
    labels: DataFrame, tokens: DataFrame, key: str, load: Load, metrics_file: str
) -> DataFrame:
    """Train a model to predict ``label`` from ``tokens``, score every example and write the holdout metrics."""
    labelled_tokens = labels.join(
        tokens.groupBy(key).agg(learning.token_set(col("token")).alias("tokens")), key
    )
    dataset = materialize(
        labelled_tokens.withColumn("role", learning.role(col(key), col("label")))
    )
    examples = learning.with_hashed_features(dataset, "tokens", _WORD_FEATURES)
    scored = learning.score(learning.train(examples, penalty=20.0), examples)
    load.write_json(metrics_file, learning.held_out_quality(scored))
    return scored


def predict_publication(star: Star, load: Load) -> DataFrame:
    """Predict each named project's publication probability from its name, description, schools and years."""
    projects = star.projects.filter(isnotnull("nom_projet"))
    text = lower(concat_ws(" ", "nom_projet", "description"))
    word_tokens = projects.select(
        "id_projet",
        explode_outer(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)).alias(
            "token"
        ),
    )
    context_tokens = star.facts.select(
        "id_projet",
        explode(
            array(_feature_token("school", "id_ecole"), _feature_token("year", "annee"))
        ),
    )
    labels = projects.select("id_projet", col("publier").alias("label"))
    scored = _train_and_score(
        labels,
        word_tokens.union(context_tokens),
        "id_projet",
        load,
        PUBLICATION_QUALITY,
    )
    return scored.select("id_projet", "role", "probability")


def predict_hiring(star: Star, load: Load) -> DataFrame:
    """Predict the hiring probability of each student with facts from their years, schools, subjects and internships."""
    facts = lookup(
        star.student_facts("annee", "id_ecole", "id_stage", "id_matiere"),
        star.subject_lists,
        ["id_matiere"],
    )
    internship_tokens = (
        when(isnotnull("id_stage"), token)
        for token in (lit("intern="), _feature_token("intern", "annee"))
    )
    context_tokens = array(
        _feature_token("school", "id_ecole"),
        _feature_token("year", "annee"),
        *internship_tokens,
    )
    tokens = facts.select(
        "id_etudiant",
        explode(concat(context_tokens, split_list(col("nom_matiere")))).alias("token"),
    )
    labels = star.students.select("id_etudiant", isnotnull("id_employe").alias("label"))
    scored = _train_and_score(labels, tokens, "id_etudiant", load, HIRING_QUALITY)
    return scored.select(
        "id_etudiant", col("label").alias("hired"), "role", "probability"
    )


def cluster_subject_profiles(
    star: Star, load: Load, num_clusters: int = 8
) -> DataFrame:
    """Cluster students by subject with k-means, returning each one's ``profile`` and squared centroid ``distance``.

    Also writes each cluster's size and per-subject mean. K-means runs on hashed vectors; the centroids and
    distances are then computed exactly from the unhashed subjects.
    """
    student_subjects = materialize(
        subjects_taken(star)
        .select("id_etudiant", explode("subjects").alias("subject"))
        .distinct()
    )
    students = materialize(
        student_subjects.groupBy("id_etudiant").agg(
            learning.token_set(col("subject")).alias("tokens")
        )
    )
    assignments = materialize(
        _assign_profiles(
            learning.with_hashed_features(students, "tokens", _SUBJECT_FEATURES),
            num_clusters,
        )
    )
    clustered = lookup(student_subjects, assignments, ["id_etudiant"])

    # Both broadcast tables are small: one row per profile.
    cluster_sizes = assignments.groupBy("profile").agg(count("*").alias("students"))
    subject_counts = (
        clustered.groupBy("profile", "subject")
        .count()
        .join(broadcast(cluster_sizes), "profile")
    )
    centroids = load.replace(
        PROFILES,
        subject_counts.selectExpr(
            "profile", "students", "subject", "count / students AS mean"
        ),
    )

    # For a binary vector v and a centroid m, |v - m|^2 = |m|^2 + the sum of 1 - 2m over the subjects taken.
    squared_norms = centroids.groupBy("profile").agg(
        F.sum(col("mean") ** 2).alias("norm")
    )
    offsets = (
        lookup(clustered, centroids.drop("students"), ["profile", "subject"])
        .groupBy("id_etudiant", "profile")
        .agg(
            count("*").cast("int").alias("subjects"),
            F.sum(1 - 2 * col("mean")).alias("offset"),
        )
    )
    distance = greatest(col("norm") + col("offset"), lit(0.0))
    return offsets.join(broadcast(squared_norms), "profile").select(
        "id_etudiant", "subjects", "profile", distance.alias("distance")
    )


def _assign_profiles(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each student a cluster. Caps k at the number of distinct vectors, because k-means fails above that."""
    num_clusters = min(
        num_clusters, vectors.select(xxhash64("features")).distinct().count()
    )
    if num_clusters < 2:
        return vectors.select("id_etudiant", lit(0).alias("profile"))
    model = KMeans(
        k=num_clusters, seed=1, maxIter=15, tol=0.01, predictionCol="profile"
    ).fit(vectors)
    return model.transform(vectors).select("id_etudiant", "profile")
