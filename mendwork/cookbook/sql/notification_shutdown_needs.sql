SELECT nota, parada_ums FROM ${classified_notifications}
