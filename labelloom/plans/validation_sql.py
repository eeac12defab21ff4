"""DuckDB reference queries for the loss, validation and checkpoint jobs."""

from labelloom.plans.common_sql import (
    MODEL_CTES,
    codes,
    head_cells,
    softplus,
    threshold_sweep_ctes,
    weight,
)

_BCE_TERM = f"case when y then 21 * {softplus('-x')} else {softplus('x')} end"

_LOSS_CASE_CTES = f"""{MODEL_CTES},
weighted_cells as (
    select c.*, {weight("coalesce(counts, 0)")} as weight
    from case_cells c join model_heads using (model_name) left join rankings using (cls_type, label_code)),
loss_cases as (
    select model_name, image_id, count_output::double as counted, count(*) filter (y) as actual,
           sum(repeats) as repeats,
           avg({_BCE_TERM}) as bce, avg(weight * {_BCE_TERM}) as weighted_bce,
           ln(sum(exp(x - top))) + max(top - x) filter (is_target) as entropy, max(weight) filter (is_target) as weight,
           avg(case when is_target then 0.25 * (1 - sigmoid) ^ 2 * {softplus("-x")}
                    else 0.75 * sigmoid ^ 2 * {softplus("x")} end) as focal
    from weighted_cells group by model_name, image_id, count_output)"""

WEIGHTED_BCE_LOSS = f"""with {_LOSS_CASE_CTES}
select model_name, count(*) as cases, avg(bce) as bce, avg(weighted_bce) as class_weighted_bce,
       avg((counted - actual) ^ 2) as count_mse, avg(bce) + 0.01 * count_mse as loss
from loss_cases group by model_name"""

CROSS_ENTROPY_LOSS = f"""with {_LOSS_CASE_CTES}
select model_name, count(*) as cases, avg(entropy) as cross_entropy,
       sum(weight * entropy) / sum(weight) as class_weighted,
       avg((counted - repeats) ^ 2) as count_mse, cross_entropy + 0.01 * count_mse as loss
from loss_cases where actual > 0 group by model_name"""

FOCAL_LOSS_SOFTMAX = f"""with {_LOSS_CASE_CTES}
select model_name, gamma, count(*) as cases, avg((1 - exp(-entropy)) ^ gamma * entropy) as loss_mean,
       loss_mean * cases as loss_sum
from (select *, unnest([0, 2]) as gamma from loss_cases where actual > 0) group by model_name, gamma"""

FOCAL_LOSS_SIGMOID = f"""with {_LOSS_CASE_CTES}
select model_name, count(*) as cases, avg(focal) as loss from loss_cases where actual > 0 group by model_name"""


def _multi_label_validation_query(
    images_sql: str, order: str = "md5('1234:' || image_id)"
) -> str:
    return f"""with {MODEL_CTES}, {head_cells("net_full", images_sql)},
labelled_cells as (select h.*, list_contains(labels, label_code) as y from head_cells h join featured using (image_id)),
{threshold_sweep_ctes("labelled_cells", "model_name")},
losses as (
    select (row_number() over (order by {order}) - 1) // 96 as batch, avg({_BCE_TERM}) as cls,
           (count_output - count(*) filter (y)) ^ 2 as num
    from labelled_cells join featured using (image_id) group by image_id, count_output),
batches as (select 'net_full' as model_name, avg(cls) as cls, avg(num) as num from losses group by batch)
select cases, sum(cls + 0.01 * num) / (cases / 96) as val_loss, avg(cls) as cls_loss, avg(num) as num_loss,
       threshold, f2
from batches join best using (model_name) group by cases, threshold, f2"""


MULTI_LABEL_VALIDATION = _multi_label_validation_query(
    "(select * from images where subset = 'val' and obj_num <= 10)"
)

VALIDATION_ON_TUNING = _multi_label_validation_query(
    f"(select image_id, {codes('labels')} as labels from tuning_labels)",
    order="(select place from tuning_order as listed(id, place) where id = image_id)",
)

SINGLE_LABEL_VALIDATION = f"""with {MODEL_CTES},
own_labels as (
    select image_id, ordinal, list_filter(labels, lambda code: list_contains(classes, code)) as own
    from (select *, 'net_full' as model_name from images where subset = 'val' and obj_num <= 3)
    join model_heads using (model_name)),
{head_cells("net_full", "(select * from own_labels where len(own) > 0)")},
runs as (
    select *, own[run % len(own) + 1] as label_code
    from (select *, unnest([0, 2]) as run
          from (select *, (row_number() over (order by ordinal) - 1) // 48 as batch from featured))),
batches as (
    select count(*) as size, count(*) filter (place = 1) as first, count(*) filter (place <= 10) as near,
           avg(entropy) as cls, avg((count_output - len(own)) ^ 2) as num
    from runs join head_cells using (image_id, label_code) group by run, batch)
select (sum(size) // 2)::bigint as cases, sum(first) / sum(size) as top1, sum(near) / sum(size) as top10,
       avg(cls) + 0.01 * avg(num) as val_loss, avg(cls) as cls_loss, avg(num) as num_loss
from batches having count(*) > 0"""

CHECKPOINT_STEP_CTES = """
results as (select distinct run_id, iteration, always_save, score from validation_log where not isnan(score)),
later as (
    select *, row_number() over (partition by run_id order by iteration) as step from results where iteration > 0),
steps as (
    select run_id, 0::bigint as step, 0 as iteration, null::double as score, false as saved,
           coalesce(max(score) filter (iteration = 0), 0) as best_score
    from results group by run_id
    union all
    select l.run_id, l.step, l.iteration, l.score, l.always_save or l.score > s.best_score,
           case when l.always_save or l.score > s.best_score then l.score else s.best_score end
    from steps s join later l on l.run_id = s.run_id and l.step = s.step + 1)"""

CHECKPOINT_DECISIONS = f"""with recursive {CHECKPOINT_STEP_CTES}
select run_id, iteration, score, saved, best_score from steps where step > 0"""
