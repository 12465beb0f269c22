SELECT nota, sit_notas FROM ${classified_notifications}
