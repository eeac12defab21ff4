"""Shared SQL fragments for the DuckDB reference queries, which define each job's expected output as simply as possible.

The queries live in `<module>_sql.py` next to their jobs. They share no code with the jobs; tests compare the results.
"""


def codes(labels: str) -> str:
    """Return SQL that splits a label string into a list of codes."""
    return rf"list_filter(string_split_regex(coalesce({labels}, ''), '[\s\v]+'), lambda code: code <> '')"


def weight(counts: str) -> str:
    """Return SQL for the clipped inverse-frequency weight."""
    return f"10000 / least(greatest({counts}, 50), 10000)"


def f2(true_positives: str, actual: str, predicted: str) -> str:
    """Return SQL for the F2 score of a single image."""
    return f"case when {true_positives} > 0 then 5 * {true_positives} / (4 * {actual} + {predicted}) else 0 end"


def softplus(x: str) -> str:
    """Return SQL that computes ln(1 + e^x) without overflow."""
    return f"(greatest({x}, 0) + ln(1 + exp(-abs({x}))))"


def threshold_sweep_ctes(scores_table: str, keys: str) -> str:
    """Build the `sweep` and `best` CTEs from a table with a `score` and boolean label `y` per `keys`, image and class."""
    return f"""
swept_images as (
    select {keys}, image_id, pct, count(*) filter (y) as actual, count(*) filter (score > pct / 100) as predicted,
           count(*) filter (y and score > pct / 100) as hits
    from (select {keys}, image_id, score, y, unnest(range(1, 100)) as pct from {scores_table}
          where y or score > 0.01 or class_idx = 0)
    group by all),
sweep as (
    select {keys}, pct, count(*) as cases, avg({f2("hits", "actual", "predicted")}) as f2,
           sum(predicted)::bigint as predicted_labels
    from swept_images group by all),
best as (
    select {keys}, cases, min(pct) / 100 as threshold, arg_min(f2, pct) as f2
    from (select * from sweep qualify f2 >= max(f2) over (partition by {keys}) - 1e-12) group by all)"""


def head_cells(model_name: str, images_table: str) -> str:
    """Build the CTEs that apply a model's head to `images_table`.

    `featured` holds the images with valid features and their count output. `head_cells` has a row per image and class.
    """
    return f"""
featured as (
    select i.*, features::double[] as features,
           (select list_dot_product(count_weights::double[], features::double[]) + count_bias::double
            from model_heads where model_name = '{model_name}') as count_output
    from {images_table} i join usable_features using (image_id)),
head_logits as (
    select model_name, image_id, class_idx, label_code, list_dot_product(weights, features) + bias as x
    from (select *, '{model_name}' as model_name from featured) join model_classes using (model_name)),
head_cells as (
    select *, power / sum(power) over (partition by image_id) as score,
           ln(sum(power) over (partition by image_id)) + max(x) over (partition by image_id) - x as entropy,
           row_number() over (partition by image_id order by x desc, class_idx) as place
    from (select *, exp(x - max(x) over (partition by image_id)) as power from head_logits))"""


STANDARD_THRESHOLDS = "unnest([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6]::double[])"

LABEL_CTES = f"""
ranking as (
    select label_code, count(*) as counts,
           row_number() over (order by count(*) desc, label_code desc)::int - 1 as class_idx
    from human_labels join trainable_classes on label_name = label_code group by label_code),
tuning_codes as (
    select image_id, unnest(codes) as label_code, generate_subscripts(codes, 1) as label_no
    from (select image_id, {codes("labels")} as codes from tuning_labels)),
tuning_ranking as (
    select label_code, count(*) as counts,
           row_number() over (order by count(*) desc, label_code desc)::int - 1 as class_idx
    from tuning_codes join trainable_classes using (label_code) group by label_code),
rankings as (select 'trainable' as cls_type, * from ranking union all select 'tuning', * from tuning_ranking),
folded as (
    select image_id, list(label_code order by row_no) as labels, list(class_idx order by row_no) as label_idx,
           count(*)::int as obj_num, sum(counts)::bigint as total_counts, total_counts // count(*) as avg_counts,
           min(counts) as rare_counts
    from human_labels join ranking on label_name = label_code
    where confidence = 1 and image_id not in ('', 'b10c4e7d90a35f21', 'b10c82f6c15d7e08', 'b10cd93a6b2041fc')
    group by image_id),
images as (
    select *, row_number() over (order by md5('1234:' || image_id)) - 1 as ordinal,
           case when ordinal < count(*) over () * 9 // 10 then 'train' else 'val' end as subset
    from folded)"""

MODEL_CTES = f"""{LABEL_CTES},
model_classes as (
    select model_name, cls_type, unnest(classes) as label_code, generate_subscripts(classes, 1)::int - 1 as class_idx,
           unnest(weights)::double[] as weights, unnest(bias)::double as bias, unnest(thresholds) as own_threshold
    from model_heads),
usable_features as materialized (
    select distinct * from image_features
    where len(features) = 32 and len(list_filter(features, lambda x: isfinite(x))) = 32),
checked_outputs as (
    select o.*, activation, len(logits) <> len(classes) as wrong_length,
           len(list_filter(logits, lambda x: isfinite(x))) < len(logits) as not_finite
    from model_outputs o join model_heads using (model_name)),
usable as (
    select distinct model_name, image_id, tta_pass, logits, count_output, activation from checked_outputs
    where not wrong_length and not not_finite),
logit_cells as (
    select * exclude (logits), unnest(logits)::double as x, generate_subscripts(logits, 1)::int - 1 as class_idx,
           list_max(logits)::double as top
    from usable),
cells as (
    select l.*, label_code, own_threshold, 1 / (1 + exp(least(-x, 700))) as sigmoid,
           case when activation = 'sigmoid' then sigmoid
                else exp(x - top) / sum(exp(x - top)) over (partition by model_name, image_id, tta_pass) end as score
    from logit_cells l join model_classes using (model_name, class_idx)),
mean_cells as (
    select model_name, image_id, class_idx, label_code, count(*)::int as passes, avg(score) as score
    from cells group by all),
ensemble_cells as (
    select image_id, class_idx, label_code, count(*)::int as models, avg(score) as score from mean_cells
    where model_name in ('net_a', 'net_b', 'net_c') group by all),
truth as (select image_id, label_code, min(label_no) as label_no, count(*) as repeats from tuning_codes group by all),
case_cells as (
    select c.*, label_no is not null as y, coalesce(repeats, 0) as repeats,
           label_no = min(label_no) over (partition by model_name, image_id) as is_target
    from cells c left join truth using (image_id, label_code)
    where tta_pass = 0 and image_id in (select image_id from tuning_labels))"""
