"""Applicant record fields, the two feature layouts and the input table schemas."""

from dataclasses import dataclass

# Applicant record fields, with the names and order used in CSV headers and JSON messages.
FIELDS = (
    "id",
    "Age",
    "Accessibility",
    "EdLevel",
    "Employment",
    "Gender",
    "MentalHealth",
    "MainBranch",
    "YearsCode",
    "YearsCodePro",
    "Country",
    "PreviousSalary",
    "HaveWorkedWith",
    "ComputerSkills",
    "Employed",
)
CELLS = tuple("applicant_id" if field == "id" else field.lower() for field in FIELDS)
CELLS_SCHEMA = ", ".join(f"{cell} string" for cell in CELLS)

NUMBER_CELLS = ("yearscode", "yearscodepro", "previoussalary", "computerskills")
CATEGORY_CELLS = ("gender", "mainbranch", "country", "haveworkedwith")
CATEGORY_INDEXES = tuple(f"{cell}_index" for cell in CATEGORY_CELLS)


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered feature names of a feature vector."""

    names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def category_slots(self) -> tuple[int, ...]:
        """The vector positions of the unordered categorical features."""
        return tuple(
            slot for slot, name in enumerate(self.names) if name in CATEGORY_INDEXES
        )

    @property
    def category_cells(self) -> tuple[str, ...]:
        """The source columns of the categorical features, which follow all numeric features."""
        return tuple(
            self.names[slot].removesuffix("_index") for slot in self.category_slots
        )


# Feature layout used for batch training.
TRAINER_LAYOUT = FeatureLayout(("age_numeric", *NUMBER_CELLS, *CATEGORY_INDEXES))

# Feature layout used to encode scoring requests.
REQUEST_LAYOUT = FeatureLayout(
    (
        "age",
        "accessibility",
        "edlevel",
        "employment",
        "gender",
        "mentalhealth",
        "mainbranch",
        "yearscode",
        "yearscodepro",
        "previoussalary",
        "tool_count",
        "computerskills",
    )
)

TABLES = {
    "survey_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": (
        "topic string, msg_offset bigint, arrived_at timestamp_ntz, sent_at timestamp_ntz, "
        "payload string"
    ),
    "consumer_commits": (
        "group_name string, topic string, committed_at timestamp_ntz, last_offset bigint"
    ),
    "batch_files": "file_id bigint, file_name string, modified_at timestamp_ntz",
    "batch_rows": f"file_id bigint, line_no bigint, {CELLS_SCHEMA}",
    "saved_models": (
        "save_id bigint, model_name string, saved_at timestamp_ntz, metadata_json string"
    ),
    "model_nodes": (
        "save_id bigint, tree_no int, node_no int, class_stats array<double>, left_child int, "
        "right_child int, feature_index int, split_values array<double>, num_categories int"
    ),
    "model_categories": "save_id bigint, field_name string, known_values array<string>",
    "api_requests": "request_id bigint, received_at timestamp_ntz, url_path string, body string",
    "prediction_history": (
        "entry_id bigint, logged_at timestamp_ntz, model_ref string, input_data string, "
        "employment_status string"
    ),
}
