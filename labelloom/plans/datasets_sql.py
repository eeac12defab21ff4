"""DuckDB reference queries for the deterministic dataset jobs."""

from labelloom.plans.common_sql import LABEL_CTES, weight

TRAIN_VAL_SPLIT = (
    f"with {LABEL_CTES} select image_id, ordinal, subset, labels, obj_num from images"
)

IMAGE_WEIGHTS = f"""with {LABEL_CTES}
select image_id, {weight("rare_counts")} as rare_weight, {weight("avg_counts")} as avg_weight,
       1.01 - (root - min(root) over ()) / nullif(max(root) over () - min(root) over (), 0) as minmax_weight
from (select *, sqrt(rare_counts) as root from images where subset = 'train')"""

MULTI_HOT_TARGETS = f"""with {LABEL_CTES}
select image_id, list_transform(slice, lambda i: list_contains(label_idx, i)::int) as target,
       len(list_intersect(slice, label_idx))::int as target_count
from (select *, range(100, (select least(count(*), 200) from ranking)) as slice from folded)"""

MULTI_LABEL_VALIDATION_SET = f"""with {LABEL_CTES}
select image_id, row_number() over (order by ordinal) - 1 as val_no, list_sort(list_distinct(label_idx)) as target_idx,
       len(target_idx)::int as target_count
from images where subset = 'val' and obj_num <= 10"""

SINGLE_LABEL_VALIDATION_SAMPLE = f"""with {LABEL_CTES}
select image_id, len(own)::int as target_count, own[1] as target_0, own[2 % len(own) + 1] as target_2
from (select *, list_filter(label_idx, lambda i: i < 1000) as own from images)
where subset = 'val' and obj_num <= 3 and len(own) > 0 order by ordinal limit 3000"""

TUNING_SET = f"""with {LABEL_CTES},
sound as (
    select image_id, list(class_idx) as label_idx, range((select least(count(*), 100) from tuning_ranking)) as slice
    from tuning_codes left join tuning_ranking using (label_code) group by image_id having count(class_idx) = count(*))
select image_id, 'test/' || image_id || '.jpg' as file_path,
       list_transform(slice, lambda i: list_contains(label_idx, i)::int) as target,
       len(list_intersect(slice, label_idx))::int as target_count
from sound"""

PREDICTION_IMAGE_LIST = """
select image_id, row_number() over (order by row_no) - 1 as ordinal, 'test/' || image_id || '.jpg' as file_path,
       'test/' || image_id || '.jpg' in (select file_path from image_files) as has_file
from sample_submission"""
