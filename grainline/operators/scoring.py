"""Request scoring. An invalid request gets an error response without affecting other requests."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.features import (
    SERVING_PROFILE,
    SERVING_FEATURES,
    SILVER_PROFILE,
    FeatureProfile,
)
from grainline.functions.labels import to_response_label
from grainline.functions.vectors import (
    feature_name_at,
    slice_vector,
    string_array_literal,
)
from grainline.operators.partitioning import repartition_if_small
from grainline.operators.prediction import Predictor
from grainline.operators.profiles import measured_files
from grainline.operators.requests import OK, parse_request_bodies
from grainline.sources.models import StoredModel

MISSING_FEATURE = "missing_feature"
NO_MODEL = "no_model"
RESPONSE_FIELDS = ("prediction", "probability", "error")


class ScoringService:
    """A model and its feature profile. Defaults to the serving profile if it covers all model inputs, else silver."""

    def __init__(self, model: StoredModel, profile: FeatureProfile | None = None):
        self.model = model
        self.profile = profile or (
            SERVING_PROFILE
            if set(model.inputs) <= set(SERVING_FEATURES)
            else SILVER_PROFILE
        )
        self.can_predict = set(model.inputs) <= set(
            self.profile.names
        ) and model.num_inputs <= len(model.inputs)
        self.needs = model.inputs if self.can_predict else []
        self._predictor = Predictor(model)

    def respond(self, features_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Score parsed requests, where ``names`` lists the elements of the ``features`` vector in order."""
        error = F.coalesce(F.nullif("status", F.lit(OK)), "reason")
        if self.can_predict:
            inputs = F.when(error.isNull(), slice_vector(map(names.index, self.needs)))
            label = to_response_label(
                feature_name_at(self.model.class_names, "prediction")
            )
            responses_df = self._predictor.predict(features_df, inputs).withColumns(
                {"prediction": label, "error": error}
            )
        else:
            null_value = F.lit(None)
            response_values = (
                null_value.cast("string"),
                null_value.cast("double"),
                F.coalesce(error, F.lit(MISSING_FEATURE)),
            )
            responses_df = features_df.withColumns(
                dict(zip(RESPONSE_FIELDS, response_values))
            )
        responses_df = responses_df.withColumn(
            "model_version", self.model.version_column()
        )
        return responses_df.drop("status", "used_key", "reason", "features")


def _extract_request_features(
    requests: DataFrame, key: str, profile: FeatureProfile
) -> AbstractContextManager[DataFrame]:
    return measured_files(
        parse_request_bodies(repartition_if_small(requests, key)), key, profile
    )


@contextmanager
def responses(
    requests: DataFrame, key: str, service: ScoringService
) -> Iterator[DataFrame]:
    """Yield the requests with ``raw_body`` replaced by response columns, for use within a ``with`` block.

    A response has ``model_version``, ``elapsed_ms``, and either ``prediction`` and ``probability`` or an ``error``.
    Rows sharing a ``key`` must be duplicates. Only the filter images the model requires are computed.
    """
    profile = service.profile.narrowed_to(service.needs)
    with _extract_request_features(requests, key, profile) as features_df:
        yield service.respond(features_df, profile.names)


def model_version_as_of(
    models: Sequence[StoredModel], timestamp: Column | str
) -> Column:
    """Return the highest model version registered at or before ``timestamp``, or null if there is none."""
    newest_first = sorted(models, key=lambda model: -model.version)
    cases = [
        F.when(F.unix_micros(timestamp) >= model.registered_micros, model.version)
        for model in newest_first
    ]
    return F.coalesce(*cases, F.lit(None)).cast("bigint")


@contextmanager
def responses_over_time(
    requests: DataFrame, key: str, services: Sequence[ScoringService]
) -> Iterator[DataFrame]:
    """Like ``responses``, but score each request with the model version active at its ``received_at`` time."""
    version_col = F.col("model_version")
    routed_df = requests.withColumn(
        "model_version", model_version_as_of([s.model for s in services], "received_at")
    )
    null_col_types = {
        "elapsed_ms": "double",
        "prediction": "string",
        "probability": "double",
    }
    response_dfs = [
        routed_df.filter(version_col.isNull())
        .drop("raw_body")
        .withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in null_col_types.items()
            }
        )
        .withColumn("error", F.lit(NO_MODEL))
    ]
    with ExitStack() as exit_stack:
        for full_profile in dict.fromkeys(service.profile for service in services):
            services_by_version = {
                service.model.version: service
                for service in services
                if service.profile == full_profile
            }
            profile = full_profile.narrowed_to(
                name
                for service in services_by_version.values()
                for name in service.needs
            )
            features_df = exit_stack.enter_context(
                _extract_request_features(
                    routed_df.filter(version_col.isin(*services_by_version)),
                    key,
                    profile,
                )
            )
            response_dfs += [
                service.respond(
                    features_df.filter(version_col == version), profile.names
                )
                for version, service in services_by_version.items()
            ]
        yield reduce(DataFrame.unionByName, response_dfs)


def check_profile_compatibility(
    versions_df: DataFrame, profiles: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each registered model and feature profile, report the required features that the profile is missing."""
    profile_structs = [
        F.struct(
            F.lit(profile).alias("profile"),
            string_array_literal(names).alias("offered"),
        )
        for profile, names in profiles.items()
    ]
    required_features = F.coalesce(
        "selected_features", string_array_literal(sorted(SERVING_FEATURES))
    )
    missing_features = F.filter(
        required_features,
        lambda name: ~F.array_contains("offered", name).eqNullSafe(True),
    )
    return versions_df.select(
        "model_version", "selected_features", F.inline(F.array(*profile_structs))
    ).select(
        "model_version",
        "profile",
        F.size(required_features).alias("num_needed"),
        missing_features.alias("missing_features"),
        F.size(F.array_except("offered", required_features)).alias("num_unused"),
        (F.size(missing_features) == 0).alias("usable"),
    )
