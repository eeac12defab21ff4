"""DuckDB reference queries for the results of the label preparation jobs."""

from labelloom.plans.common_sql import LABEL_CTES, weight

_TUNING_IMAGE_CTES = f"""{LABEL_CTES},
tuning_images as (
    select image_id, labels, count(label_code)::int as obj_num, count(counts)::int as known_codes,
           sum(counts)::bigint as total_counts, total_counts // count(label_code) as avg_counts,
           min(counts) as rare_counts,
           list_sort(list_distinct(list(if(counts is null, label_code, null)))) as unknown_codes
    from tuning_labels left join tuning_codes using (image_id) left join tuning_ranking using (label_code)
    group by image_id, labels)"""

RARITY_PROFILE = f"""with {LABEL_CTES}
select image_id, ordinal, obj_num, total_counts, avg_counts, rare_counts, array_to_string(labels, ' ') as labels
from images"""

CLASS_COUNTS = f"with {LABEL_CTES} select * from ranking"

TUNING_CLASS_COUNTS = f"with {LABEL_CTES} select * from tuning_ranking"

TUNING_RARITY_PROFILE = f"""with {_TUNING_IMAGE_CTES}
select image_id, obj_num, total_counts, avg_counts, rare_counts, labels from tuning_images
where obj_num > 0 and known_codes = obj_num"""

REJECTED_TUNING_LABELS = f"""with {_TUNING_IMAGE_CTES}
select image_id, case when obj_num = 0 then 'no_labels' else 'unknown_class' end as reason, unknown_codes, known_codes
from tuning_images where obj_num = 0 or known_codes < obj_num"""

MISSING_IMAGE_FILES = f"""with {LABEL_CTES}
select image_id, 'train/' || image_id || '.jpg' as expected_path from folded
where expected_path not in (select file_path from image_files)"""

CLASS_SLICES = f"""with {LABEL_CTES}
select cls_type, label_code, counts, class_idx // 100 * 100 as slice_start, class_idx % 100 as local_idx
from rankings"""

CLASS_WEIGHTS = f"""with {LABEL_CTES}
select cls_type, label_code, counts, {weight("counts")} as inverse_weight,
       least((sqrt(max(counts) over kind) - sqrt(min(counts) over kind)) / sqrt(counts), 100) as sqrt_weight
from rankings window kind as (partition by cls_type)"""
