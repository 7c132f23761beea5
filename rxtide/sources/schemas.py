"""Explicit schemas of the landed inputs and the staged tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 15 text columns of a landed claims row, in source order.
CLAIM_COLUMNS = (
    "utilization_type", "state", "ndc", "labeler_code", "product_code", "package_size",
    "year", "quarter", "suppression_used", "product_name", "units_reimbursed",
    "number_of_prescriptions", "total_amount_reimbursed", "medicaid_amount_reimbursed",
    "non_medicaid_amount_reimbursed",
)

RAW_CLAIMS = T.StructType([T.StructField(c, S) for c in CLAIM_COLUMNS])

STAGED_CLAIMS = T.StructType([
    T.StructField("utilization_type", S), T.StructField("state", S), T.StructField("ndc", S),
    T.StructField("labeler_code", S), T.StructField("product_code", S),
    T.StructField("package_size", S), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("suppressed", T.BooleanType()),
    T.StructField("product_name", S), T.StructField("units_reimbursed", T.DoubleType()),
    T.StructField("number_of_prescriptions", T.LongType()),
    T.StructField("total_amount_reimbursed", T.DoubleType()),
    T.StructField("medicaid_amount_reimbursed", T.DoubleType()),
    T.StructField("non_medicaid_amount_reimbursed", T.DoubleType()),
])

INGREDIENT_STRUCT = T.StructType([T.StructField("name", S), T.StructField("strength", S)])

DIRECTORY_RECORD = T.StructType([
    T.StructField("product_ndc", S), T.StructField("generic_name", S),
    T.StructField("brand_name", S),
    T.StructField("active_ingredients", T.ArrayType(INGREDIENT_STRUCT)),
    T.StructField("dosage_form", S), T.StructField("route", T.ArrayType(S)),
    T.StructField("product_type", S), T.StructField("marketing_start_date", S),
    T.StructField("marketing_end_date", S), T.StructField("labeler_name", S),
    T.StructField("marketing_category", S), T.StructField("application_number", S),
])

DIRECTORY_PAGE = T.StructType([T.StructField("results", T.ArrayType(DIRECTORY_RECORD))])
CLAIMS_PAGE = T.StructType([T.StructField("results", T.ArrayType(RAW_CLAIMS))])

STATUS_REPLIES = T.StructType([
    T.StructField("ndc11", S), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])
INGREDIENT_REPLIES = T.StructType([
    T.StructField("rxcui", S), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

# Approval records: every column is text as landed.
APPROVAL_COLUMNS = (
    "Ingredient", "DF_Route", "Trade_Name", "Applicant", "Strength", "Appl_Type", "Appl_No",
    "Product_No", "TE_Code", "Approval_Date", "RLD", "RS", "Type",
)
APPROVALS = T.StructType([T.StructField(c, S) for c in APPROVAL_COLUMNS])

CLAIM_DATASETS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("dataset_id", S),
])

# Body of a code-status reply; only the fields the history keeps.
STATUS_BODY = T.StructType([
    T.StructField("ndcStatus", T.StructType([
        T.StructField("status", S), T.StructField("active", S),
        T.StructField("rxcui", S), T.StructField("conceptName", S),
    ])),
])

# Body of a concept-to-ingredient reply; only the fields the lookup keeps.
RELATED_BODY = T.StructType([
    T.StructField("relatedGroup", T.StructType([
        T.StructField("conceptGroup", T.ArrayType(T.StructType([
            T.StructField("tty", S),
            T.StructField("conceptProperties", T.ArrayType(T.StructType([
                T.StructField("name", S),
            ]))),
        ]))),
    ])),
])

HISTORY = T.StructType([
    T.StructField("ndc9", S), T.StructField("ndc11_queried", S), T.StructField("status", S),
    T.StructField("active", S), T.StructField("rxcui", S), T.StructField("concept_name", S),
])

CONCEPTS = T.StructType([T.StructField("rxcui", S), T.StructField("ingredient", S)])

INPUT_SCHEMAS = {
    "ndc_listings": DIRECTORY_RECORD,
    "ndc_status_replies": STATUS_REPLIES,
    "ingredient_replies": INGREDIENT_REPLIES,
    "drug_approvals": APPROVALS,
    "claim_datasets": CLAIM_DATASETS,
}
