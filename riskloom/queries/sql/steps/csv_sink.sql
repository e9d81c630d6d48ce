SELECT * FROM {{previous_decision_pivot}}
