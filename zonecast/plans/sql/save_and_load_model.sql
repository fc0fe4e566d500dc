-- The rows of no_intercept_v1 as stored.
SELECT class_index, surcharge_class, intercept, weights FROM surcharge_weights WHERE model_name = 'no_intercept_v1'
