SELECT nota, susp FROM ${classified_notifications}
