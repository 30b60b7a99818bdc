FROM vaers_symptoms WHERE symptom1 = 'Nausea' AND symptom2 = 'Vomiting'
