SELECT nota, imed_pria, impd FROM ${classified_notifications}
