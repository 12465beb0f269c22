SELECT nota, nova_data_ence FROM ${classified_notifications}
