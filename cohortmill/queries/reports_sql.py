"""DuckDB reference SQL for the reports."""

from cohortmill.queries.sql_fragments import PERSON, items

_LIST_ITEMS = f"SELECT DISTINCT id_matiere, unnest({items('nom_matiere')}) AS subject FROM dimension_matiere"
_VALID_INTERNSHIPS = "SELECT * FROM dimension_info_stage WHERE date_fin >= date_debut"

ENROLMENT_CUBE = """
SELECT grouping(annee, nom_ecole, nationalite)::INT AS rolled_up, annee, nom_ecole, nationalite,
    count(*) AS facts, count(DISTINCT id_etudiant) AS students, count(DISTINCT id_stage) AS internships
FROM fait_annee LEFT JOIN dimension_ecole USING (id_ecole) LEFT JOIN dimension_etudiant USING (id_etudiant)
GROUP BY CUBE (annee, nom_ecole, nationalite) HAVING count(*) > 0"""

PUBLICATION_RATES = """
WITH counts AS (
    SELECT nom_ecole, annee, count(DISTINCT id_projet) AS projects,
        count(DISTINCT id_projet) FILTER (publier) AS published,
        count(DISTINCT id_projet) FILTER (NOT publier) AS unpublished,
        count(DISTINCT id_projet) FILTER (publier IS NULL) AS undecided,
        published / nullif(published + unpublished, 0) AS rate
    FROM fait_annee JOIN dimension_ecole USING (id_ecole) JOIN dimension_projet USING (id_projet)
    WHERE nom_projet IS NOT NULL GROUP BY nom_ecole, annee)
SELECT *, CASE WHEN rate IS NOT NULL
    THEN (SELECT count(*) + 1 FROM counts o WHERE o.annee = c.annee AND o.rate > c.rate)::INT END AS year_rank
FROM counts c"""

COHORT_RETENTION = f"""
WITH years AS (
    SELECT DISTINCT {PERSON}, annee, min(annee) OVER (PARTITION BY {PERSON}) AS cohort
    FROM fait_annee JOIN dimension_etudiant USING (id_etudiant) WHERE nom || prenom IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM years WHERE annee = cohort GROUP BY cohort)
SELECT cohort, annee - cohort AS years_since, count(*) AS persons, cohort_size, count(*) / cohort_size AS retention
FROM years JOIN sizes USING (cohort) GROUP BY cohort, annee, cohort_size"""

SCHOOL_TRANSFERS = """
WITH attended AS (
    SELECT DISTINCT id_etudiant, dense_rank() OVER (PARTITION BY id_etudiant ORDER BY annee) AS step, nom_ecole
    FROM fait_annee JOIN dimension_ecole USING (id_ecole) WHERE id_etudiant IS NOT NULL),
upcoming AS (SELECT id_etudiant, step - 1 AS step, nom_ecole FROM attended)
SELECT gone.nom_ecole AS from_school, come.nom_ecole AS to_school,
    count(*) AS moves, count(DISTINCT id_etudiant) AS students
FROM (FROM attended EXCEPT FROM upcoming) gone JOIN (FROM upcoming EXCEPT FROM attended) come USING (id_etudiant, step)
GROUP BY ALL"""

STUDENT_SUMMARY = f"""
SELECT id_etudiant, nom, prenom, entreprise, date_embauche, min(annee) AS first_year, max(annee) AS last_year,
    count(DISTINCT annee) AS study_years, count(DISTINCT id_ecole) AS schools,
    count(DISTINCT id_stage) AS internships, count(DISTINCT subject) AS subjects,
    count(DISTINCT id_projet) FILTER (publier) AS published_projects
FROM dimension_etudiant LEFT JOIN dimension_employe USING (id_employe) LEFT JOIN fait_annee USING (id_etudiant)
LEFT JOIN dimension_projet USING (id_projet) LEFT JOIN ({_LIST_ITEMS}) USING (id_matiere)
GROUP BY ALL"""

SUBJECT_ENROLMENT = f"""
WITH taken AS (FROM fait_annee JOIN ({_LIST_ITEMS}) USING (id_matiere) WHERE id_etudiant IS NOT NULL),
counts AS (SELECT subject, annee, count(DISTINCT id_etudiant) AS students FROM taken GROUP BY ALL),
years AS (SELECT annee, count(DISTINCT id_etudiant) AS everyone FROM taken GROUP BY ALL)
SELECT c.*, coalesce(p.students, 0) AS previous_students, c.students / everyone AS year_share
FROM counts c JOIN years USING (annee) LEFT JOIN counts p ON p.subject = c.subject AND p.annee = c.annee - 1"""

SUBJECT_PAIRS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY subject) AS own FROM ({_LIST_ITEMS}))
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT id_matiere) FROM held) / (a.own * b.own) AS lift
FROM held a JOIN held b USING (id_matiere) WHERE a.subject < b.subject GROUP BY a.subject, b.subject, a.own, b.own"""

FREQUENT_SUBJECT_SETS = f"""
WITH RECURSIVE held AS (
    SELECT *, greatest(count(DISTINCT id_matiere) OVER () / 200, 5) AS needed FROM ({_LIST_ITEMS})),
grown AS (
    SELECT id_matiere, subject AS subjects, subject AS last_item, 1 AS set_size FROM held
    QUALIFY count(*) OVER (PARTITION BY subject) >= needed
    UNION ALL
    SELECT id_matiere, subjects || '; ' || subject, subject, set_size + 1
    FROM grown JOIN held USING (id_matiere) WHERE subject > last_item
    QUALIFY count(*) OVER (PARTITION BY subjects, subject) >= needed)
SELECT subjects, set_size, count(*) AS baskets FROM grown GROUP BY ALL"""

HIRING_OUTCOMES = """
WITH last_facts AS (FROM fait_annee QUALIFY annee = max(annee) OVER (PARTITION BY id_etudiant))
SELECT nom_ecole, annee AS last_year, count(DISTINCT id_etudiant) AS students,
    count(DISTINCT id_etudiant) FILTER (e.id_employe IS NOT NULL) AS hired,
    count(DISTINCT id_etudiant) FILTER (year(date_embauche) <= annee + 1) AS hired_soon,
    count(DISTINCT id_etudiant) FILTER (pays != nationalite) AS hired_abroad, hired / students AS hire_rate
FROM last_facts JOIN dimension_ecole USING (id_ecole) JOIN dimension_etudiant s USING (id_etudiant)
LEFT JOIN dimension_employe e ON e.id_employe = s.id_employe GROUP BY nom_ecole, annee"""

INTERNSHIP_DURATIONS = f"""
SELECT pays, year(date_debut)::INT AS start_year, count(*) AS internships, sum(days) / count(*) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT *, (date_fin - date_debut + 1)::INT AS days FROM ({_VALID_INTERNSHIPS})) GROUP BY pays, start_year"""

TOP_INTERNSHIP_HOSTS = """
SELECT nom_ecole,
    (row_number() OVER (PARTITION BY nom_ecole ORDER BY count(DISTINCT id_stage) DESC, entreprise))::INT AS host_rank,
    entreprise, count(DISTINCT id_stage) AS internships, max(annee) AS last_year
FROM fait_annee JOIN dimension_ecole USING (id_ecole) JOIN dimension_info_stage USING (id_stage)
WHERE entreprise IS NOT NULL GROUP BY nom_ecole, entreprise QUALIFY host_rank <= 5"""

INTERNSHIP_TO_HIRE = """
WITH interns AS (
    SELECT id_etudiant, id_employe, entreprise, min(date_debut) AS first_day
    FROM fait_annee JOIN dimension_info_stage USING (id_stage) JOIN dimension_etudiant USING (id_etudiant)
    WHERE entreprise IS NOT NULL AND date_debut IS NOT NULL GROUP BY ALL)
SELECT i.entreprise, count(*) AS interns, count(date_embauche) AS hired, count(date_embauche) / count(*) AS hire_rate,
    sum(date_embauche - first_day) / count(date_embauche) AS mean_days_to_hire
FROM interns i LEFT JOIN dimension_employe e
    ON e.id_employe = i.id_employe AND e.entreprise = i.entreprise AND date_embauche >= first_day
GROUP BY i.entreprise"""

INTERNSHIP_MOBILITY = """
SELECT nationalite, pays AS stage_pays, count(*) AS placements,
    count(*) / sum(count(*)) OVER (PARTITION BY nationalite) AS share, nationalite != pays AS abroad
FROM (SELECT DISTINCT id_etudiant, id_stage FROM fait_annee)
JOIN dimension_etudiant USING (id_etudiant) JOIN dimension_info_stage USING (id_stage)
WHERE nationalite || pays IS NOT NULL GROUP BY nationalite, pays"""

OVERLAPPING_INTERNSHIPS = f"""
WITH placed AS (
    SELECT DISTINCT id_etudiant, id_stage, date_debut, date_fin FROM fait_annee JOIN ({_VALID_INTERNSHIPS}) USING (id_stage))
SELECT id_etudiant, a.id_stage AS id_stage_a, b.id_stage AS id_stage_b,
    greatest(a.date_debut, b.date_debut) AS overlap_start,
    (least(a.date_fin, b.date_fin) - overlap_start + 1)::INT AS overlap_days
FROM placed a JOIN placed b USING (id_etudiant) WHERE a.id_stage < b.id_stage AND overlap_days > 0"""

INTERNSHIPS_PER_MONTH = f"""
WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY pays, today) AS busy
    FROM (SELECT *, date_debut + unnest(range(date_fin - date_debut + 1))::INT AS today FROM ({_VALID_INTERNSHIPS})))
SELECT pays, date_trunc('month', today)::DATE AS month_start, count(DISTINCT id_stage) AS running,
    count(*) FILTER (today = date_debut) AS started, count(*) AS intern_days, max(busy) AS peak
FROM days GROUP BY ALL"""
