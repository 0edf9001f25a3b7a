"""Import a feature table and models produced by external tools.

Other tools write the ``asm`` property in uppercase. Feature names are case-sensitive here, so an imported model
would not find its inputs among newly extracted features unless they are renamed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.sources import files
from grainline.sources.feature_files import read_features
from grainline.sources.models import is_model_folder, load_model_folder, save_model
from grainline.sources.tables import create_local_df
from grainline.sources.versioned import open_table, overwrite_table

FOREIGN_SPELLING, OWN_SPELLING = "_ASM_", "_asm_"


def import_outputs(
    spark: SparkSession,
    features: DataFrame | str,
    models: DataFrame | str,
    output_dir: str,
    *,
    rename_asm: bool = False,
) -> DataFrame:
    """Copy a feature table to ``features``, and a model folder or model versions table to ``models``.

    Data is copied unchanged unless ``rename_asm`` is set, which only affects column names and feature lists.
    Raises before writing if column names would collide. Writes and returns the ``renames`` table, which holds
    the number of renamed features per model.
    """
    target_spelling = OWN_SPELLING if rename_asm else FOREIGN_SPELLING

    def normalize_names(names: list[str] | None) -> list[str] | None:
        return names and [
            name.replace(FOREIGN_SPELLING, target_spelling) for name in names
        ]

    features_df = read_features(spark, features)
    column_names = normalize_names(features_df.columns)
    if duplicate_names := sorted(
        {name for name in column_names if column_names.count(name) > 1}
    ):
        raise ValueError(f"two columns would be called {', '.join(duplicate_names)}")
    overwrite_table(features_df.toDF(*column_names), f"{output_dir}/features")

    if (
        isinstance(models, str)
        and not files.is_file(spark, models)
        and is_model_folder(spark, models)
    ):
        model = load_model_folder(spark, models)
        normalized_features = normalize_names(model.selected_features)
        save_model(
            f"{output_dir}/models",
            model.nodes,
            normalized_features,
            model.set_version,
            class_names=model.class_names,
        )
        renamed = sum(
            old != new
            for old, new in zip(
                model.selected_features or [], normalized_features or []
            )
        )
        renames_df = create_local_df(
            spark, [(None, renamed)], "model_version bigint, num_renamed int"
        )
    else:
        versions_df = open_table(spark, models)
        normalized_features = F.transform(
            "selected_features",
            lambda x: F.replace(x, F.lit(FOREIGN_SPELLING), F.lit(target_spelling)),
        )
        overwrite_table(
            versions_df.withColumn("selected_features", normalized_features),
            f"{output_dir}/models",
        )
        renamed = F.filter(
            F.zip_with(
                "selected_features", normalized_features, lambda old, new: old != new
            ),
            lambda is_renamed: is_renamed,
        )
        renames_df = versions_df.select(
            "model_version",
            F.coalesce(F.array_size(renamed), F.lit(0)).alias("num_renamed"),
        )
    return overwrite_table(renames_df, f"{output_dir}/renames")
