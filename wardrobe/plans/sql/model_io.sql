SELECT DISTINCT layer, unit, activation, bias, weights FROM model_weights WHERE model_id = 1
