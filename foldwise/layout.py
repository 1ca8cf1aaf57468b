"""Table layouts that define the id, feature and label columns."""

from dataclasses import dataclass

# Feature columns of a screening form, in table order.
FEATURES = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
)

# Measurements that cannot be 0 in a living person, so a stored 0 indicates a missing value.
ZERO_IS_MISSING = ("glucose", "blood_pressure", "skin_thickness", "insulin", "bmi")

# The operators add columns with these names, so they cannot be used as feature names.
RESERVED_NAMES = frozenset(
    "row_id label fit is_train fold outer_fold inner_fold inner_folds role split score prediction margin base_value "
    "is_synthetic synthetic_no base_id neighbor_id choice gap draw_no cluster_no n_rows share repeat position "
    "n_probes".split()
)


@dataclass(frozen=True)
class Layout:
    """Column roles of a labelled table. The defaults describe a screening form."""

    id_column: str
    features: tuple[str, ...] = FEATURES
    label: str = "outcome"
    zero_is_missing: tuple[str, ...] = ZERO_IS_MISSING

    def __post_init__(self):
        if not self.features:
            raise ValueError("a layout needs at least one feature")
        if conflicts := [
            name
            for name in self.features
            if name.lower() in RESERVED_NAMES or name.startswith("_")
        ]:
            raise ValueError(
                f"these feature names are reserved; please rename them: {', '.join(conflicts)}"
            )

    @property
    def measured(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)


SCREENINGS_LAYOUT = Layout("screening_id")
COHORT_LAYOUT = Layout("subject_id")
REFERRALS_LAYOUT = Layout("referral_id")
BASELINES_LAYOUT = Layout("baseline_id")
EXPORTS_LAYOUT = Layout("line_no")
