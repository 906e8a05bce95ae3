"""Line templates for the text reports, rendered as column expressions."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlearn.functions.numbers import two_decimals

# Report line templates. Saved reports and the tools that read them depend on this exact wording.
OVERLAP_LINE = "{category}; total: {total_a}; {pct:.2f}% in {country_b}"
GROWTH_LINE = "{country};  {video_id}, {pct:.2f}%"
SET_SIZES_LINE = "The number of training data is {n_train} and the number of testing data is {n_test}"
KNN_SETTINGS_LINE = "The dimension is {dimension} and the k value is {k}"
ACCURACY_LINE = "The accuracy is {accuracy:.2f}%"
CLASS_SCORES_LINE = (
    "the label is {label}. Precision is {precision_score:.2f}. "
    "Recall is {recall_score:.2f}, f1 score is {f1_score:.2f}"
)
SPLIT_ACCURACY_LINE = "{split_name} accuracy is {accuracy:.2f}%"
HIDDEN_SIZE_LINE = "Hidden layer size {hidden_size}: " + SPLIT_ACCURACY_LINE


def render(template: str, **constants: object) -> Column:
    """Render a template, filling each placeholder from ``constants`` or else the named column."""
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = F.lit(constants[name]) if name in constants else F.col(name)
            parts.append(
                two_decimals(value) if format_spec == ".2f" else value.cast("string")
            )
    return F.concat(*parts)
