SELECT parameter_name, parameter_value, description FROM credit_parameter
